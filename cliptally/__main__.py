"""CLI entry point for `python -m cliptally` and spark-submit."""

import sys

from cliptally.cli import main

if __name__ == "__main__":
    sys.exit(main())
