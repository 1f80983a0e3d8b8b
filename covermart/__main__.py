"""Entry point for ``python -m covermart`` and for ``spark-submit``."""

import sys

from covermart.cli import main

sys.exit(main())
