"""Command-line entry point: ``python -m starmart.llm JOB DATA_DIR [options]``."""

import sys

from starmart.cli import main
from starmart.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
