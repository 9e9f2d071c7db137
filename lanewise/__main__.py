"""Entry point for ``python -m lanewise`` and ``spark-submit``."""

import sys

from lanewise.cli import main

sys.exit(main())
