"""CLI entry point for the corpus jobs: ``python -m guestkeep.llm <job> [options]``."""

import sys

from guestkeep.cli import main
from guestkeep.llm.queries import JOBS

sys.exit(main(offered=JOBS))
