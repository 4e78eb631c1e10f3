"""Entry point for `python -m fleetvitals` and `spark-submit`."""

from fleetvitals.cli import main

if __name__ == "__main__":
    main()
