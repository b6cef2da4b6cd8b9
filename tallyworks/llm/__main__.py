"""Run a corpus job from the command line: ``python -m tallyworks.llm <job> --data <folder> --out <folder>``."""

from tallyworks.__main__ import main
from tallyworks.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
