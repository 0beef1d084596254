"""Spark jobs for guest-retention analytics on hotel booking data."""

__version__ = "0.1.0"
