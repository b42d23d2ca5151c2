"""Jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning a job with the same ``output_dir`` resumes or updates the
existing output. The ``*_sql`` module next to each job is a reference implementation in plain DuckDB
SQL, which the tests compare the job against.
"""
