"""Named end-to-end pipelines over a data directory, each a function of ``(spark, data_dir)``.

A plan reads the directory's tables (``molspark.sources.tables``), never writes to it, and returns
its result as a DataFrame. Any output is written to a new directory, named after the plan, under
``spark.checkpoint.dir``. To use custom paths, call the jobs in ``molspark.jobs`` instead.
"""
