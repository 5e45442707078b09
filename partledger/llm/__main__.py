"""Run a training-data query from the command line: ``python -m partledger.llm --help``."""

from partledger.catalog import discover_plans
from partledger.cli import main
from partledger.llm import queries

if __name__ == "__main__":
    main(plans=discover_plans(queries))
