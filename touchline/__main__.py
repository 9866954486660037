"""Run a job with `python -m touchline`, or by passing this file to `spark-submit`."""

import sys

from touchline.cli import main

if __name__ == "__main__":
    sys.exit(main())
