"""Entry point for ``python -m marketmile`` and ``spark-submit``."""

import sys

from marketmile.cli import main

sys.exit(main())
