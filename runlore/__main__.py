"""CLI entry point for ``python -m runlore`` and spark-submit."""

import sys

from runlore.cli import main

sys.exit(main())
