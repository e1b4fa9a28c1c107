"""Entry point for `python -m statharbor` and `spark-submit`."""

from statharbor.cli import main

main()
