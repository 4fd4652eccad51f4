"""Run a corpus job from the command line: ``python -m answerlake.llm --help``."""

from answerlake.__main__ import main
from answerlake.jobs import get_module_jobs
from answerlake.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
