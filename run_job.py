"""Entry point for ``spark-submit``: ``spark-submit [Spark options] run_job.py <job> [options]``."""

import sys

from guestkeep.cli import main

if __name__ == "__main__":
    sys.exit(main())
