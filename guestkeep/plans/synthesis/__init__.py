"""Synthetic tables of any size for load tests and demos. A given seed produces the same rows in any environment."""
