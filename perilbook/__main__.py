"""CLI entry point for ``python -m perilbook`` and ``spark-submit``."""

from perilbook.cli import main

if __name__ == "__main__":
    main()
