"""CLI entry point: run ``python -m earnscope``, or pass this file to ``spark-submit``."""

from earnscope.cli import main

if __name__ == "__main__":
    main()
