"""End-to-end jobs.

Each job is a function over DataFrames or paths. Each ``run_*`` function runs a
job over a folder of input tables (``<root>/<table>.parquet``), writing any
output under a fresh folder of the shared checkpoint area, and returns the
result as a DataFrame (read back from storage when the job writes one).
"""
