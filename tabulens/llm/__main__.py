"""CLI entry point for the corpus jobs: `python -m tabulens.llm JOB`."""

from tabulens.cli import main
from tabulens.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
