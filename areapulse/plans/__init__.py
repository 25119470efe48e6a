"""End-to-end jobs.

Each public function named like a query takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` and returns the result as a DataFrame,
leaving the action to the caller.  Functions named ``run_...`` also perform the
job's writes.
"""
