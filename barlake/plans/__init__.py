"""End-to-end batch jobs.

Each job takes DataFrames or paths and writes its outputs. The ``run_*``
functions run a job over a folder of Parquet tables (``<name>.parquet``),
write to a fresh folder under the session's checkpoint root, and return
the job's result read back from what was written.
"""
