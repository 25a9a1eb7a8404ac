"""Entry point for `python -m gridwear`, and the script to pass to spark-submit."""

import sys

from gridwear.cli import main

if __name__ == "__main__":
    sys.exit(main())
