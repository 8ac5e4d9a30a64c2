"""Entry point for ``python -m liftcast`` and for ``spark-submit``."""

import sys

from liftcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
