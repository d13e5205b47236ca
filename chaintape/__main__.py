"""CLI entry point for ``python -m chaintape`` and ``spark-submit``."""

from chaintape.cli import main

if __name__ == "__main__":
    main()
