"""Run as `python -m starsift`, or pass this file to spark-submit."""

import sys

from starsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
