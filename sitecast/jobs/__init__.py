"""Job entry points that read inputs, run operators and write results to caller-supplied paths.

Jobs never overwrite or delete existing data: plain outputs require a new path, and stored tables are append-only.
"""
