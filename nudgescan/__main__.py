"""CLI entry point for ``python -m nudgescan`` and ``spark-submit``."""

from nudgescan.cli import main

if __name__ == "__main__":
    main()
