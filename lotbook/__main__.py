"""Entry point for running jobs with ``python -m lotbook`` or ``spark-submit``."""

import sys

from lotbook.cli import main

sys.exit(main())
