"""Entry point for ``python -m barolake`` and for ``spark-submit``."""

import sys

from barolake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
