"""CLI entry point for `python -m ringfence` and spark-submit."""

import sys

from ringfence.cli import main

sys.exit(main())
