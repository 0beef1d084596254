"""Guest data imports from and exports to external systems."""
