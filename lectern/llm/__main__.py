"""CLI entry point for the corpus jobs: ``python -m lectern.llm JOB --data FOLDER``."""

from lectern.cli import main
from lectern.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
