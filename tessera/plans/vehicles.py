"""Vehicle history: attach make and year from sale records to accidents, then count.

The sale attributes are reduced to one (make, year) per VIN with a partial aggregate
before they meet the accidents, so neither a VIN with thousands of rows nor a resold VIN
multiplies or concentrates the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import fill_from_group
from tessera.plans.tables import table


def accidents_with_make(incidents: DataFrame) -> DataFrame:
    """One row per accident (type ``A``) with the greatest (make, year) of its VIN's sale
    rows (type ``I`` with a non-empty make; make compared first, NULL year lowest); both
    NULL when the VIN was never sold. Makes are kept whole, spaces included."""
    accidents = incidents.where(F.col("incident_type") == "A").select("incident_id", "vin")
    sales = incidents.where((F.col("incident_type") == "I") & (F.col("make") != "")).select("vin", "make", "year")
    return fill_from_group(accidents, sales, "vin", ["make", "year"])


def accident_counts_by_make(accidents: DataFrame) -> DataFrame:
    return accidents.groupBy("make", "year").agg(F.count(F.lit(1)).alias("accidents"))


def accidents_with_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accident with the make and year from its vehicle's sales."""
    return accidents_with_make(table(spark, tables_dir, "incidents"))


def accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per make and year."""
    return accident_counts_by_make(accidents_with_make(table(spark, tables_dir, "incidents")))


# Result SQL (DuckDB dialect) stating both reports over the incidents table.
ACCIDENTS_WITH_VEHICLE_SQL = """
WITH best AS (
  SELECT vin, make, year FROM incidents WHERE incident_type = 'I' AND make <> ''
  QUALIFY row_number() OVER (PARTITION BY vin ORDER BY make DESC, year DESC NULLS LAST) = 1)
SELECT a.incident_id, a.vin, b.make, b.year
FROM incidents a LEFT JOIN best b USING (vin) WHERE a.incident_type = 'A'"""

ACCIDENT_COUNTS_SQL = ("SELECT make, year, count(*) AS accidents FROM ("
                       + ACCIDENTS_WITH_VEHICLE_SQL + ") GROUP BY make, year")
