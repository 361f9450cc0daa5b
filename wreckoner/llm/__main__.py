"""Run a corpus job from the command line: ``python -m wreckoner.llm JOB DATA_DIR``."""

from wreckoner.__main__ import main
from wreckoner.jobs import all_jobs
from wreckoner.llm import jobs

if __name__ == "__main__":
    main(jobs=all_jobs([jobs]))
