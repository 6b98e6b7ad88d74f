"""CLI entry point for ``python -m vitrine`` and ``spark-submit vitrine/__main__.py``."""

import sys

from vitrine.cli import main

if __name__ == "__main__":
    sys.exit(main())
