"""CLI entry point for ``python -m cotalake`` and ``spark-submit``."""

from cotalake.cli import main

if __name__ == "__main__":
    main()
