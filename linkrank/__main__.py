"""Entry point for ``python -m linkrank`` and ``spark-submit linkrank/__main__.py``."""

import sys

from linkrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
