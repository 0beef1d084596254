"""Behavioural personas: clusters of guests with similar stay patterns."""
