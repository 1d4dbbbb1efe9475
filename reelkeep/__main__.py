"""CLI entry point for `python -m reelkeep` and `spark-submit`."""

import sys

from reelkeep.cli import main

if __name__ == "__main__":
    sys.exit(main())
