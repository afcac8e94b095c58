"""The command line of the corpus jobs: ``python -m crashlens.llm JOB INPUT [options]``."""

from crashlens.cli import find_jobs, main
from crashlens.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs([jobs]))
