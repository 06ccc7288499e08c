"""Entry point: run `python -m tallygrid`, or pass this file to spark-submit."""

import sys

from tallygrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
