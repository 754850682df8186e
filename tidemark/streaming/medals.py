"""Streaming tally of medal awards, enriched from the static medal lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.streaming.sinks import read_stream, run_available

MEDAL_TALLY_SCHEMA = "medal_id bigint, name string, awards bigint, total_count bigint"


def medal_tally_stream(awards: DataFrame, medals: DataFrame, folder: str) -> str:
    """Keep ``<folder>/tally`` (awards and summed counts per medal) current; returns its path.

    Award rows stream in and join the static medal lookup (unknown medals drop out);
    the aggregation keeps one running total per medal, and each micro-batch stores all of
    them, so a batch replayed after a stop restores the whole table.
    """
    table = f"{folder}/tally"
    lookup = medals.select("medal_id", "name")
    tally = awards.join(broadcast_if_small(lookup), "medal_id").groupBy("medal_id", "name").agg(
        F.count(F.lit(1)).cast("bigint").alias("awards"),
        F.sum(F.col("count").cast("bigint")).cast("bigint").alias("total_count"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_available(tally.writeStream.outputMode("complete").foreachBatch(sink), f"{folder}/checkpoint")
    return table


def stream_medal_counts(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Award rows and summed counts per medal kept current by a stream, which continues from its ``state`` folder."""
    awards = read_stream(spark, source_dir, "medals_matches_players")
    medals = read_table(spark, source_dir, "medals")
    table = medal_tally_stream(awards, medals, state or run_folder(spark, "stream_medal_counts"))
    return spark.read.schema(MEDAL_TALLY_SCHEMA).parquet(table)


STREAM_MEDAL_COUNTS_SQL = """
SELECT a.medal_id, me.name, count(*)::BIGINT AS awards, sum(a.count)::BIGINT AS total_count
FROM medals_matches_players a JOIN medals me ON a.medal_id = me.medal_id
GROUP BY a.medal_id, me.name
"""
