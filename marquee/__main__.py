"""Entry point for `python -m marquee`."""

import sys

from marquee.cli import main

sys.exit(main())
