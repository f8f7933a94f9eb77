"""Entry point for `python -m tripstrata` and for `spark-submit`."""

import sys

from tripstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
