"""Entry point for ``python -m callboard`` and ``spark-submit``."""

import sys

from callboard.cli import main

sys.exit(main())
