"""Entry point for ``python -m spotledger`` and ``spark-submit``."""

import sys

from spotledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
