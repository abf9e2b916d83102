"""CLI entry point for `python -m pennant` and `spark-submit pennant/__main__.py`."""

import sys

from pennant.cli import main

if __name__ == "__main__":
    sys.exit(main())
