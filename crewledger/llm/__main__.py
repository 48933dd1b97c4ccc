"""CLI entry point for the corpus jobs: ``python -m crewledger.llm``."""

from crewledger import llm
from crewledger.cli import main
from crewledger.jobs import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(llm))
