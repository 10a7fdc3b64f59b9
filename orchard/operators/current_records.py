"""Keep the latest record of each key from a feed that repeats and corrects its records.

A record replaces another of its key by a later version only, so the outcome
depends neither on the order of arrival nor on how often a record arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_records(df: DataFrame, key: str, version: str) -> DataFrame:
    """The whole record with the greatest ``version`` per ``key``, nulls and all.

    Records of equal version are told apart by their other columns in order.
    One aggregate with a partial step before the shuffle, so a key with many
    records is no burden to one task.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    latest = df.groupBy(key).agg(F.max(F.struct(version, *rest)).alias("latest"))
    return latest.select(key, "latest.*").select(*df.columns)


def follow_feed(feed: DataFrame, path: str, key: str, version: str) -> None:
    """Take what a streaming ``feed`` has to offer into the table at ``path``, then stop.

    Each batch adds its latest records.  A batch that is repeated after a
    failure adds copies, which ``current_table`` ignores.  The stream's progress
    is kept beside the records, so a later call goes on where this one ended.
    """

    def add(batch: DataFrame, _: int) -> None:
        latest_records(batch, key, version).write.mode("append").parquet(f"{path}/records")

    feed.writeStream.foreachBatch(add).option("checkpointLocation", f"{path}/progress").trigger(availableNow=True).start().awaitTermination()


def current_table(spark: SparkSession, path: str, key: str, version: str) -> DataFrame:
    """One row per key of the table that ``follow_feed`` keeps at ``path``."""
    return latest_records(spark.read.parquet(f"{path}/records"), key, version)
