"""CLI entry point: run ``python -m clicktide`` or pass this file to ``spark-submit``."""

from clicktide.cli import main

if __name__ == "__main__":
    main()
