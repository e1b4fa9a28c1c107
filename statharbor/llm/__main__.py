"""Entry point for `python -m statharbor.llm` and `spark-submit`."""

from statharbor.llm.cli import main

main()
