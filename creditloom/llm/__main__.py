"""Command-line entry point for the corpus jobs: ``python -m creditloom.llm JOB DATA_DIR [options]``."""

from creditloom.cli import main
from creditloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
