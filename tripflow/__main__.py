"""Entry point for `python -m tripflow` and for `spark-submit`."""

import sys

from tripflow.cli import main

sys.exit(main())
