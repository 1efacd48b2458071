"""CLI entry point. Run ``python -m ledgerframe`` or pass this file to ``spark-submit``."""

import sys

from ledgerframe.cli import main

sys.exit(main())
