"""Entry point for ``python -m faresight`` and ``spark-submit``."""

import sys

from faresight.cli import main

if __name__ == "__main__":
    sys.exit(main())
