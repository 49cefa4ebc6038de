"""End-to-end jobs that read from input paths, print a summary and write their results.

Run a job by name with :func:`edgeloom.jobs.launcher.run_job` or ``python -m edgeloom``. Each job
writes only to its own subdirectories of ``output``, and a rerun overwrites them.
"""
