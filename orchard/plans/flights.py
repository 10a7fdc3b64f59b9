"""Jobs over a flight feed that repeats records and corrects them later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.current_records import current_table, follow_feed, latest_records
from orchard.plans.tables import table
from orchard.session import scratch_path

KEY, VERSION = "flight_id", "recorded_at"


def flight_current_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current record of every flight, from the flight records read as a stream.

    The table is kept at ``out_dir``; a later call with the same folder takes in
    new files only.
    """
    out_dir = out_dir or scratch_path(spark, "current_flights")
    schema = table(spark, data_dir, "flights").schema
    # Streams take a plain path for a folder; as a pattern it may also name a single file.
    feed = spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{{flights.parquet}}")
    follow_feed(feed, out_dir, KEY, VERSION)
    return current_table(spark, out_dir, KEY, VERSION)


def flight_punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays of each carrier at each airport it departs from, and its place among the carriers there.

    Delays have few distinct values, so the exact percentiles need little
    memory however many flights an airport has.
    """
    flights = table(spark, data_dir, "flights").select(KEY, VERSION, "origin", "carrier", "dep_time", "arr_delay")
    report = latest_records(flights, KEY, VERSION).groupBy("origin", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_time").isNull()).alias("cancelled"),
        F.avg("arr_delay").alias("mean_delay"),
        F.percentile("arr_delay", F.array(F.lit(0.5), F.lit(0.9))).alias("delays"),
    )
    place = Window.partitionBy("origin").orderBy(F.col("mean_delay").asc_nulls_last(), "carrier")
    airports = table(spark, data_dir, "airports").select(F.col("code").alias("origin"), F.col("name").alias("airport"))
    return report.withColumn("rank", F.row_number().over(place)).join(airports, "origin", "left").select(
        "origin", "airport", "carrier", "flights", "cancelled", "mean_delay",
        F.col("delays")[0].alias("median_delay"), F.col("delays")[1].alias("p90_delay"), "rank",
    )


# Expected-result SQL (DuckDB, tables registered as views by name).

CURRENT_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights QUALIFY rank() OVER (PARTITION BY flight_id ORDER BY recorded_at DESC) = 1"

PUNCTUALITY_SQL = f"""
SELECT origin, any_value(a.name) AS airport, carrier, count(*) AS flights,
       count(*) FILTER (dep_time IS NULL) AS cancelled, avg(arr_delay) AS mean_delay,
       quantile_cont(arr_delay, 0.5) AS median_delay, quantile_cont(arr_delay, 0.9) AS p90_delay,
       row_number() OVER (PARTITION BY origin ORDER BY avg(arr_delay) NULLS LAST, carrier) AS rank
FROM ({CURRENT_FLIGHTS_SQL}) f LEFT JOIN airports a ON a.code = f.origin
GROUP BY origin, carrier
"""
