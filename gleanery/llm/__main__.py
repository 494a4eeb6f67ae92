"""Run a corpus job from the command line: ``python -m gleanery.llm JOB DATA_DIR [options]``."""

from gleanery.__main__ import main
from gleanery.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
