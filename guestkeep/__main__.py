import sys

from guestkeep.cli import main

sys.exit(main())
