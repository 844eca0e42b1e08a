"""CLI entry point for the corpus jobs: ``python -m stampcard.llm JOB --option value``."""

from stampcard.cli import get_module_jobs, main
from stampcard.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
