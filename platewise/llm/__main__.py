"""Run a corpus job from the command line."""

from platewise.cli import main
from platewise.jobs import discover_jobs

main(jobs=discover_jobs("platewise.llm.jobs"))
