"""``python -m logflow JOB INPUT OUTPUT``: the command-line jobs of :mod:`logflow.plans.cli`."""

import sys

from logflow.plans.cli import main

sys.exit(main())
