"""Entry point of ``python -m wattvault``."""

import sys

from wattvault.cli import main

if __name__ == "__main__":
    sys.exit(main())
