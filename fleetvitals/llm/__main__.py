"""`python -m fleetvitals.llm <job> --data-dir <folder>` runs one of the built-in corpus jobs."""

from fleetvitals.cli import main
from fleetvitals.llm import queries
from fleetvitals.plans import discover_jobs

if __name__ == "__main__":
    main(jobs=list(discover_jobs(queries).values()))
