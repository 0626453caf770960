"""CLI entry point for ``python -m quern`` and ``spark-submit quern/__main__.py``."""

from quern.cli import main

if __name__ == "__main__":
    main()
