"""CLI entry point for the corpus jobs: ``python -m askmill.llm JOB``."""

from askmill.cli import main
from askmill.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
