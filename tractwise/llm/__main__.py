"""``python -m tractwise.llm JOB``: run one of the corpus queries."""

from tractwise.cli import main
from tractwise.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
