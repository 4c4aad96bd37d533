"""CLI entry point for `python -m stratafit` and spark-submit."""

from stratafit.cli import main

main()
