"""CLI entry point for ``python -m furlong`` and ``spark-submit furlong/__main__.py``."""

import sys

from furlong.cli import main

sys.exit(main())
