"""Entry point for ``python -m tractwise`` and ``spark-submit``."""

from tractwise.cli import main

if __name__ == "__main__":
    main()
