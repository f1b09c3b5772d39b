"""CLI entry point for the corpus jobs."""

import sys

from cliptally.cli import main
from cliptally.llm import jobs
from cliptally.registry import discover_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
