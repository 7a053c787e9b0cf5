"""tessera: composable PySpark jobs for market ticks, chess archives and tabular reports.

Every public function takes and returns Spark DataFrames (or writes them), so Catalyst
plans the whole job: filters reach the Parquet scan, parsing stays in JVM expressions,
and shuffles happen only on the keys a job really groups or joins by.
"""

__version__ = "0.1.0"
