"""Run a pipeline job: ``python -m turbofleet <job> --help``."""

import sys

from turbofleet.cli import main

sys.exit(main())
