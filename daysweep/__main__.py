"""CLI entry point: run `python -m daysweep`, or pass this file to spark-submit."""

import sys

from daysweep.cli import main

if __name__ == "__main__":
    sys.exit(main())
