"""Run a corpus job from the command line: ``python -m mailwright.llm --help``."""

from mailwright import catalog, cli
from mailwright.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.discover_jobs([jobs]))
