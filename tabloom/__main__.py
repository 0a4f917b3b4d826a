"""Entry point for ``python -m tabloom`` and ``spark-submit``."""

import sys

from tabloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
