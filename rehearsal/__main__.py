"""Entry point for ``python -m rehearsal``: run the pipeline for one configuration file."""

import sys

from rehearsal.cli import main

sys.exit(main())
