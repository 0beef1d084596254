"""Data quality: validation of incoming batches and stored tables, and row-level failure reports."""
