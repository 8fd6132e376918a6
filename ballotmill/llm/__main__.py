"""Entry point for running the corpus jobs with ``python -m ballotmill.llm``."""

from ballotmill.cli import main
from ballotmill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
