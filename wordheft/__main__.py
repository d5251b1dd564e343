"""Entry point for ``python -m wordheft`` and for ``spark-submit``."""

import sys

from wordheft.cli import main

if __name__ == "__main__":
    sys.exit(main())
