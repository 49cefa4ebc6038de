"""Entry point for ``python -m edgeloom JOB [options]`` and for ``spark-submit``."""

from edgeloom.jobs.launcher import main

if __name__ == "__main__":
    main()
