"""CLI entry point. Run with `python -m gridfence`, or pass this file to `spark-submit`."""

import sys

from gridfence.cli import main

if __name__ == "__main__":
    sys.exit(main())
