"""Retention offer targeting and campaign performance."""
