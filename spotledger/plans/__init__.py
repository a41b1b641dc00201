"""Jobs and reports. Each takes a SparkSession and a table directory or ``Tables`` instance, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
