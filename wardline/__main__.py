"""CLI entry point. Run ``python -m wardline`` or pass this file to ``spark-submit``."""

import sys

from wardline.cli import main

sys.exit(main())
