"""Entry point of ``python -m carsift``, and the application file for spark-submit."""

import sys

from carsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
