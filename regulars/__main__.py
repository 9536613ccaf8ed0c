"""Run a job with ``python -m regulars``, or pass this file to ``spark-submit``."""

from regulars.cli import main

if __name__ == "__main__":
    main()
