"""CLI entry point. Run ``python -m commentlake --help``, or pass this file to ``spark-submit``."""

from commentlake.cli import main

if __name__ == "__main__":
    main()
