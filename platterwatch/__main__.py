"""CLI entry point for ``python -m platterwatch`` and ``spark-submit``."""

import sys

from platterwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
