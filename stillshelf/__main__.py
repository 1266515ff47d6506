"""CLI entry point. Run ``python -m stillshelf --help``, or pass this file to ``spark-submit``."""

from stillshelf.cli import main

if __name__ == "__main__":
    main()
