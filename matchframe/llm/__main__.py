"""CLI entry point for the text jobs: `python -m matchframe.llm JOB --data-dir DIR [options]`."""

from matchframe.cli import main
from matchframe.llm.jobs import JOBS

main(jobs=JOBS, program="matchframe.llm")
