"""Run a corpus job with `python -m stratafit.llm`."""

from stratafit import llm
from stratafit.cli import main

if __name__ == "__main__":
    main(packages=[llm])
