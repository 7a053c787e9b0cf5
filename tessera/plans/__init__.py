"""Jobs and reports, one module per workload. Each job is a chain of DataFrame functions;
each report is a function of ``(spark, tables_dir)`` that reads the named Parquet tables
below ``tables_dir`` and returns the result DataFrame."""
