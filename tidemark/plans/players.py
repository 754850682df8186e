"""Players and the company they keep: who wins together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.readers import read_table

TEAM = ["match_id", "team_id"]


def teammate_pairs(details: DataFrame) -> DataFrame:
    """Matches and wins of every two players who were on one team.

    Rows are laid out by match and team once; telling players apart, the team's result and the join of its players
    all keep that layout. A team pairs only its own players, and each pair once.
    """
    rows = details.where(F.col("team_id").isNotNull()).select(*TEAM, "player_gamertag", "did_win").repartition(*TEAM)
    players = rows.select(*TEAM, "player_gamertag").distinct()
    results = rows.groupBy(*TEAM).agg(F.max((F.coalesce("did_win", F.lit(0)) == 1).cast("int")).alias("won"))
    pairs = players.withColumnRenamed("player_gamertag", "player_a").join(players.withColumnRenamed("player_gamertag", "player_b"), TEAM)
    pairs = pairs.where("player_a < player_b").join(results, TEAM)
    per_match = pairs.groupBy("player_a", "player_b", "match_id").agg(F.max("won").alias("won"))
    return per_match.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("won").cast("bigint").alias("wins"), F.avg("won").alias("win_rate")
    )


def teammate_pair_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, wins and win rate of every pair of teammates."""
    return teammate_pairs(read_table(spark, source_dir, "match_details"))


TEAMMATE_PAIR_RECORDS_SQL = """
WITH t AS (SELECT match_id, team_id, max(did_win) = 1 AS won FROM match_details WHERE team_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT match_id, team_id, player_gamertag AS player FROM match_details WHERE team_id IS NOT NULL),
m AS (SELECT a.player AS player_a, b.player AS player_b, match_id, bool_or(won) AS won
      FROM p a JOIN p b USING (match_id, team_id) JOIN t USING (match_id, team_id) WHERE a.player < b.player GROUP BY 1, 2, 3)
SELECT player_a, player_b, count(*)::BIGINT AS matches, count(*) FILTER (won)::BIGINT AS wins, count(*) FILTER (won) / count(*) AS win_rate
FROM m GROUP BY 1, 2
"""
