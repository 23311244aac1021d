"""Entry point for ``python -m homeband`` and for ``spark-submit``."""

import sys

from homeband.cli import main

sys.exit(main())
