"""CLI entry point for ``python -m stoplake`` and ``spark-submit``."""

import sys

from stoplake.cli import main

sys.exit(main())
