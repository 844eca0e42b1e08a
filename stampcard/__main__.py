"""CLI entry point for ``python -m stampcard`` and ``spark-submit``."""

from stampcard.cli import main

if __name__ == "__main__":
    main()
