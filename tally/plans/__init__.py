"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the input tables
under ``data_dir`` and returns the job's result as a DataFrame."""
