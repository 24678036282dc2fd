"""Entry point for ``python -m histolake``."""

import sys

from histolake.cli import main

sys.exit(main())
