"""CLI entry point for ``python -m tapwatch`` and ``spark-submit``."""

from tapwatch.cli import main

if __name__ == "__main__":
    main()
