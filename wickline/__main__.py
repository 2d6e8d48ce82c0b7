"""``python -m wickline``: see ``wickline.cli``."""

import sys

from wickline.cli import main

sys.exit(main())
