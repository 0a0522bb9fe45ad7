"""CLI entry point for ``python -m nightloom`` and ``spark-submit``."""

import sys

from nightloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
