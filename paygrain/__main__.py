"""CLI entry point for `python -m paygrain` and `spark-submit paygrain/__main__.py`."""

import sys

from paygrain.cli import main

if __name__ == "__main__":
    sys.exit(main())
