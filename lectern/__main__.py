"""CLI entry point for ``python -m lectern`` and ``spark-submit lectern/__main__.py``."""

from lectern.cli import main

if __name__ == "__main__":
    main()
