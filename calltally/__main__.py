"""Entry point for ``spark-submit``; see :mod:`calltally.cli`."""

import sys

from calltally.cli import main

if __name__ == "__main__":
    sys.exit(main())
