"""End-to-end jobs.

Every ``name(spark, tables)`` function reads its input tables from the folder
``tables`` (``<tables>/<table>.parquet``) and returns the job's result as a
DataFrame without running it; ``run_*`` functions also write their outputs.
"""
