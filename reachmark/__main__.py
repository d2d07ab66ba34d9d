"""Entry point for ``python -m reachmark`` and ``spark-submit``."""

import sys

from reachmark.cli import main

sys.exit(main())
