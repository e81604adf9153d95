"""Entry point for ``python -m slotbook`` and ``spark-submit``."""

import sys

from slotbook.cli import main

sys.exit(main())
