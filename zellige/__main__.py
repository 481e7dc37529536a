"""CLI entry point for `python -m zellige` and `spark-submit`."""

import sys

from zellige.cli import main

sys.exit(main())
