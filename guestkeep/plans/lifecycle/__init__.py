"""Store lifecycle jobs: initial load, weekly appends and upserts, and rolling retention.

Each job commits atomically and records what it applied, so it is idempotent and safe to restart.
"""
