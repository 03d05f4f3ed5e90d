"""CLI entry point for the corpus jobs: `python -m kerbstone.llm JOB DATA_DIR OUTPUT [options]`."""

import sys

from kerbstone.cli import main
from kerbstone.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
