"""CLI entry point for `python -m fundlake` and `spark-submit`."""

import sys

from fundlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
