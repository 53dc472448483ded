"""Entry point for ``python -m tierhouse`` and ``spark-submit``."""

import sys

from tierhouse.cli.main import main

sys.exit(main())
