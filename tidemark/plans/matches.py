"""Match telemetry: reports over broadcast and bucketed joins.

Inputs are ``matches`` (one row per match), ``match_details`` (player and match),
``medals_matches_players`` (medal awards) and the small ``medals`` and ``maps``
lookups.

Two families of reports exist for the same questions:

* the stated questions, aggregated at the grain of the facts they count;
* the *fan-out* variants, defined over details x matches x awards joined on
  ``match_id`` alone, which multiplies each match's player rows by its award rows.

The fan-out variants never build that product. Every fan-out aggregate is a sum
over matches of products of per-match aggregates (``rows = n_details * n_awards``,
``sum(kills) = kills_details * n_awards``), so both fact tables are reduced to one
row per match (map-side partial aggregation, skew-safe) before the join.

Each ``*_SQL`` constant states the same result over the raw tables for DuckDB, as
a test of the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import week_start
from tidemark.operators.joins import broadcast_if_small, join_chain, join_lookup
from tidemark.session import derived_session, run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.tables import file_version, is_built_from, mark_built_from, sink_bucketed

KILLING_SPREE = "Killing Spree"

PERFORMANCE_COLUMNS = [
    "match_id",
    "player_gamertag",
    "player_total_kills",
    "player_total_headshots",
    "player_total_weapon_damage",
    "player_total_assists",
    "player_total_deaths",
    "player_rank_on_team",
    "team_id",
]


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


# ---------------------------------------------------------------- projections


def player_performance(details: DataFrame) -> DataFrame:
    """The nine-column player performance view of match details."""
    return details.select(*PERFORMANCE_COLUMNS)


def player_performance_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-column player performance projection of match details."""
    (details,) = _read(spark, source_dir, "match_details")
    return player_performance(details)


PLAYER_PERFORMANCE_VIEW_SQL = """
SELECT match_id, player_gamertag, player_total_kills, player_total_headshots,
       player_total_weapon_damage, player_total_assists, player_total_deaths,
       player_rank_on_team, team_id
FROM match_details
"""

# ---------------------------------------------------------------- stated reports


def kills_per_player(details: DataFrame) -> DataFrame:
    """Mean kills and row count per gamertag over the player's own rows."""
    return details.groupBy("player_gamertag").agg(
        F.avg(F.col("player_total_kills").cast("double")).alias("avg_kills"),
        F.count(F.lit(1)).cast("bigint").alias("matches"),
    )


def avg_kills_per_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean kills and rows per player over their own match rows.

    The details are read from the tables bucketed on match_id and left-joined to
    matches there (no exchange): matches holds each id once, so every detail row is
    kept exactly once, including rows whose match is missing.
    """
    store_bucketed(spark, source_dir, tables=("match_details", "matches"))
    s = derived_session(spark, _BUCKET_JOIN_SETTINGS)
    md = s.table(bucketed_name("match_details"))
    m = s.table(bucketed_name("matches")).select("match_id", "playlist_id")
    return kills_per_player(md.join(m, "match_id", "left"))


AVG_KILLS_PER_PLAYER_SQL = """
SELECT player_gamertag, avg(player_total_kills)::DOUBLE AS avg_kills, count(*)::BIGINT AS matches
FROM match_details GROUP BY player_gamertag
"""


def kill_leaderboard(details: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with the highest mean kills, ties by gamertag, with 1-based positions.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps its best ``k``), so
    only ``k`` rows per task reach the final ordering.
    """
    top = kills_per_player(details).orderBy(F.desc("avg_kills"), F.asc("player_gamertag")).limit(k)
    order = Window.orderBy(F.desc("avg_kills"), F.asc("player_gamertag"))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"),
        "player_gamertag",
        "avg_kills",
        "matches",
    )


def kill_leaderboard_top20(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty players with the highest mean kills, in order."""
    (details,) = _read(spark, source_dir, "match_details")
    return kill_leaderboard(details, 20)


KILL_LEADERBOARD_TOP20_SQL = """
SELECT (row_number() OVER (ORDER BY avg_kills DESC, player_gamertag ASC))::INTEGER AS position,
       player_gamertag, avg_kills, matches
FROM (SELECT player_gamertag, avg(player_total_kills)::DOUBLE AS avg_kills, count(*)::BIGINT AS matches
      FROM match_details GROUP BY player_gamertag)
ORDER BY avg_kills DESC, player_gamertag ASC
LIMIT 20
"""


def plays_per_playlist(matches: DataFrame) -> DataFrame:
    return matches.groupBy("playlist_id").agg(F.count(F.lit(1)).cast("bigint").alias("times_played"))


def most_played_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches per playlist."""
    (matches,) = _read(spark, source_dir, "matches")
    return plays_per_playlist(matches)


MOST_PLAYED_PLAYLIST_SQL = """
SELECT playlist_id, count(*)::BIGINT AS times_played FROM matches GROUP BY playlist_id
"""


def plays_per_map(matches: DataFrame) -> DataFrame:
    return matches.groupBy("mapid").agg(F.count(F.lit(1)).cast("bigint").alias("times_played"))


def most_played_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches per map id."""
    (matches,) = _read(spark, source_dir, "matches")
    return plays_per_map(matches)


MOST_PLAYED_MAP_SQL = """
SELECT mapid, count(*)::BIGINT AS times_played FROM matches GROUP BY mapid
"""


def killing_sprees_by_map_name(
    awards: DataFrame, medals: DataFrame, matches: DataFrame, maps: DataFrame, medal_name: str = KILLING_SPREE
) -> DataFrame:
    """Award rows of the named medal, counted by the name of the match's map.

    The medal filter runs on the broadcast lookup first; awards are then counted per
    match before meeting ``matches`` (which grows with the facts and is shuffled,
    never broadcast); the map lookup is broadcast last.
    """
    wanted = medals.where(F.col("name") == medal_name).select("medal_id")
    per_match = (
        awards.join(broadcast_if_small(wanted), "medal_id", "left_semi")
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("awards"))
    )
    placed = per_match.join(matches.select("match_id", "mapid").hint("shuffle_merge"), "match_id")
    named = join_lookup(placed, maps.select("mapid", "name"), "mapid")
    return named.groupBy("name").agg(F.sum("awards").cast("bigint").alias("killing_spree_count"))


def killing_spree_by_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Killing Spree awards per map name."""
    awards, medals, matches, maps = _read(
        spark, source_dir, "medals_matches_players", "medals", "matches", "maps"
    )
    return killing_sprees_by_map_name(awards, medals, matches, maps)


KILLING_SPREE_BY_MAP_SQL = """
SELECT p.name, count(*)::BIGINT AS killing_spree_count
FROM medals_matches_players a
JOIN medals me ON a.medal_id = me.medal_id AND me.name = 'Killing Spree'
JOIN matches m ON a.match_id = m.match_id
JOIN maps p ON m.mapid = p.mapid
GROUP BY p.name
"""


def playlist_map_kills(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean kills over joined detail rows and distinct matches per (playlist, map)."""
    per_match = details.groupBy("match_id").agg(
        F.sum(F.col("player_total_kills").cast("bigint")).alias("kills"),
        F.count("player_total_kills").alias("n"),
        F.count(F.lit(1)).alias("rows"),
    )
    joined = per_match.join(matches.select("match_id", "playlist_id", "mapid"), "match_id")
    return joined.groupBy("playlist_id", "mapid").agg(
        (F.sum("kills") / F.sum("n")).cast("double").alias("avg_kills"),
        F.count(F.lit(1)).cast("bigint").alias("total_plays"),
    )


def playlist_map_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean kills and distinct matches per playlist and map."""
    details, matches = _read(spark, source_dir, "match_details", "matches")
    return playlist_map_kills(details, matches)


PLAYLIST_MAP_SUMMARY_SQL = """
SELECT m.playlist_id, m.mapid, avg(md.player_total_kills)::DOUBLE AS avg_kills,
       count(DISTINCT md.match_id)::BIGINT AS total_plays
FROM match_details md JOIN matches m ON md.match_id = m.match_id
GROUP BY m.playlist_id, m.mapid
"""

# ---------------------------------------------------------------- fan-out reports


def _fanout_per_match(details: DataFrame, matches: DataFrame, awards: DataFrame) -> DataFrame:
    """One row per match present on all three sides with its fan-out row count and kill sum."""
    d = details.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_details"),
        F.count("player_total_kills").alias("n_kills"),
        F.sum(F.col("player_total_kills").cast("bigint")).alias("kills"),
    )
    a = awards.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_awards"),
        F.count("medal_id").alias("n_medals"),
    )
    # Clustering matches on match_id alone lets its grouping and both joins share the
    # hash partitioning of the two per-match aggregates: no further exchange.
    m = (
        matches.select("match_id", "playlist_id", "mapid")
        .repartition("match_id")
        .groupBy("match_id", "playlist_id", "mapid")
        .agg(F.count(F.lit(1)).alias("n_matches"))
    )
    joined = m.join(d, "match_id").join(a, "match_id")
    mult = F.col("n_matches") * F.col("n_awards")
    return joined.select(
        "match_id",
        "playlist_id",
        "mapid",
        (mult * F.col("n_details")).alias("fan_rows"),
        (mult * F.col("n_kills")).alias("fan_kill_rows"),
        (mult * F.coalesce(F.col("kills"), F.lit(0))).alias("fan_kills"),
        (F.col("n_matches") * F.col("n_medals") * F.col("n_details")).alias("fan_medal_rows"),
    )


def fanout_plays_per_playlist(details: DataFrame, matches: DataFrame, awards: DataFrame) -> DataFrame:
    f = _fanout_per_match(details, matches, awards)
    return f.groupBy("playlist_id").agg(F.sum("fan_rows").cast("bigint").alias("times_played"))


def most_played_playlist_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fan-out join rows per playlist."""
    details, matches, awards = _read(spark, source_dir, "match_details", "matches", "medals_matches_players")
    return fanout_plays_per_playlist(details, matches, awards)


_FANOUT_SQL = """
(SELECT md.player_total_kills, m.playlist_id, m.mapid, mp.player_gamertag AS award_gamertag, mp.medal_id
 FROM match_details md
 JOIN matches m ON md.match_id = m.match_id
 JOIN medals_matches_players mp ON md.match_id = mp.match_id)
"""

MOST_PLAYED_PLAYLIST_FANOUT_SQL = f"""
SELECT playlist_id, count(*)::BIGINT AS times_played FROM {_FANOUT_SQL} f GROUP BY playlist_id
"""


def fanout_plays_per_map(details: DataFrame, matches: DataFrame, awards: DataFrame) -> DataFrame:
    f = _fanout_per_match(details, matches, awards)
    return f.groupBy("mapid").agg(F.sum("fan_rows").cast("bigint").alias("times_played"))


def most_played_map_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fan-out join rows per map id."""
    details, matches, awards = _read(spark, source_dir, "match_details", "matches", "medals_matches_players")
    return fanout_plays_per_map(details, matches, awards)


MOST_PLAYED_MAP_FANOUT_SQL = f"""
SELECT mapid, count(*)::BIGINT AS times_played FROM {_FANOUT_SQL} f GROUP BY mapid
"""


def fanout_playlist_map_kills(details: DataFrame, matches: DataFrame, awards: DataFrame) -> DataFrame:
    f = _fanout_per_match(details, matches, awards)
    return f.groupBy("playlist_id", "mapid").agg(
        (F.sum("fan_kills") / F.sum("fan_kill_rows")).cast("double").alias("avg_kills"),
        F.sum("fan_rows").cast("bigint").alias("total_plays"),
    )


def playlist_map_summary_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean kills and fan-out rows per playlist and map."""
    details, matches, awards = _read(spark, source_dir, "match_details", "matches", "medals_matches_players")
    return fanout_playlist_map_kills(details, matches, awards)


PLAYLIST_MAP_SUMMARY_FANOUT_SQL = f"""
SELECT playlist_id, mapid, avg(player_total_kills)::DOUBLE AS avg_kills, count(*)::BIGINT AS total_plays
FROM {_FANOUT_SQL} f GROUP BY playlist_id, mapid
"""


def fanout_kills_per_award_holder(details: DataFrame, matches: DataFrame, awards: DataFrame) -> DataFrame:
    """Per award-side gamertag: mean kills of every details row of the matches it holds awards in,
    weighted by its award rows there."""
    d = details.groupBy("match_id").agg(
        F.count("player_total_kills").alias("n_kills"),
        F.sum(F.col("player_total_kills").cast("bigint")).alias("kills"),
    )
    m = matches.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_matches"))
    a = awards.groupBy("match_id", "player_gamertag").agg(F.count(F.lit(1)).alias("n_awards"))
    joined = a.join(m, "match_id").join(d, "match_id")
    w = F.col("n_awards") * F.col("n_matches")
    return joined.groupBy("player_gamertag").agg(
        (F.sum(w * F.coalesce(F.col("kills"), F.lit(0))) / F.sum(w * F.col("n_kills")))
        .cast("double")
        .alias("avg_kills")
    )


def avg_kills_per_player_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean kills per award holder over the match-id fan-out join."""
    details, matches, awards = _read(spark, source_dir, "match_details", "matches", "medals_matches_players")
    return fanout_kills_per_award_holder(details, matches, awards)


AVG_KILLS_PER_PLAYER_FANOUT_SQL = f"""
SELECT award_gamertag AS player_gamertag, avg(player_total_kills)::DOUBLE AS avg_kills
FROM {_FANOUT_SQL} f GROUP BY award_gamertag
"""


def fanout_medals_by_map_name(
    details: DataFrame, matches: DataFrame, awards: DataFrame, maps: DataFrame
) -> DataFrame:
    f = _fanout_per_match(details, matches, awards)
    named = join_lookup(f, maps.select("mapid", "name"), "mapid")
    return named.groupBy("name").agg(F.sum("fan_medal_rows").cast("bigint").alias("killing_spree_count"))


def killing_spree_by_map_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fan-out join rows with a medal per map name, without a medal filter."""
    details, matches, awards, maps = _read(
        spark, source_dir, "match_details", "matches", "medals_matches_players", "maps"
    )
    return fanout_medals_by_map_name(details, matches, awards, maps)


KILLING_SPREE_BY_MAP_FANOUT_SQL = f"""
SELECT p.name, count(f.medal_id)::BIGINT AS killing_spree_count
FROM {_FANOUT_SQL} f JOIN maps p ON f.mapid = p.mapid
GROUP BY p.name
"""

# ---------------------------------------------------------------- player and team reports


def kill_death_ratio(details: DataFrame) -> DataFrame:
    """Career matches, kills, deaths and kill-death ratio per player, exact repeats once."""
    per_match = (
        details.dropDuplicates()
        .groupBy("player_gamertag", "match_id")
        .agg(
            F.sum(F.col("player_total_kills").cast("bigint")).alias("k"),
            F.sum(F.col("player_total_deaths").cast("bigint")).alias("d"),
        )
    )
    out = per_match.groupBy("player_gamertag").agg(
        F.count("match_id").cast("bigint").alias("matches"),
        F.sum("k").cast("bigint").alias("kills"),
        F.sum("d").cast("bigint").alias("deaths"),
    )
    return out.withColumn(
        "kd", F.when(F.col("deaths") != 0, F.col("kills").cast("double") / F.col("deaths"))
    )


def player_kd_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career matches, kills, deaths and kill-death ratio per player."""
    (details,) = _read(spark, source_dir, "match_details")
    return kill_death_ratio(details)


PLAYER_KD_RATIO_SQL = """
SELECT player_gamertag, count(DISTINCT match_id)::BIGINT AS matches,
       sum(player_total_kills)::BIGINT AS kills, sum(player_total_deaths)::BIGINT AS deaths,
       CASE WHEN sum(player_total_deaths) <> 0
            THEN sum(player_total_kills)::DOUBLE / sum(player_total_deaths) END AS kd
FROM (SELECT DISTINCT * FROM match_details) GROUP BY player_gamertag
"""


def win_rate_by_playlist(details: DataFrame, matches: DataFrame) -> DataFrame:
    per_match = (
        details.select("match_id", "player_gamertag", "did_win")
        .join(matches.select("match_id", "playlist_id"), "match_id")
        .groupBy("player_gamertag", "playlist_id", "match_id")
        .agg(F.max(F.when(F.col("did_win") == 1, 1).otherwise(0)).alias("won"))
    )
    return (
        per_match.groupBy("player_gamertag", "playlist_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("matches"),
            F.sum("won").cast("bigint").alias("wins"),
        )
        .withColumn("win_rate", F.col("wins").cast("double") / F.col("matches"))
    )


def player_win_rate_by_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, wins and win rate per player and playlist."""
    details, matches = _read(spark, source_dir, "match_details", "matches")
    return win_rate_by_playlist(details, matches)


PLAYER_WIN_RATE_BY_PLAYLIST_SQL = """
SELECT md.player_gamertag, m.playlist_id,
       count(DISTINCT md.match_id)::BIGINT AS matches,
       count(DISTINCT CASE WHEN md.did_win = 1 THEN md.match_id END)::BIGINT AS wins,
       count(DISTINCT CASE WHEN md.did_win = 1 THEN md.match_id END)::DOUBLE
         / count(DISTINCT md.match_id) AS win_rate
FROM match_details md JOIN matches m ON md.match_id = m.match_id
GROUP BY md.player_gamertag, m.playlist_id
"""


def weekly_map_plays(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy(week_start("completion_date").alias("week_start"), "mapid")
        .agg(F.count(F.lit(1)).cast("bigint").alias("plays"))
    )


def map_plays_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches per map and week."""
    (matches,) = _read(spark, source_dir, "matches")
    return weekly_map_plays(matches)


MAP_PLAYS_WEEKLY_SQL = """
SELECT date_trunc('week', completion_date)::DATE AS week_start, mapid, count(*)::BIGINT AS plays
FROM matches GROUP BY 1, 2
"""


def medals_per_player(awards: DataFrame, medals: DataFrame) -> DataFrame:
    distinct_awards = awards.dropDuplicates()
    named = join_lookup(distinct_awards, medals.select("medal_id", F.col("name").alias("medal_name")), "medal_id")
    return named.groupBy("player_gamertag", "medal_id", "medal_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.sum(F.col("count").cast("bigint")).cast("bigint").alias("total_count"),
    )


def medal_counts_per_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award rows and summed counts per player and medal."""
    awards, medals = _read(spark, source_dir, "medals_matches_players", "medals")
    return medals_per_player(awards, medals)


MEDAL_COUNTS_PER_PLAYER_SQL = """
SELECT a.player_gamertag, a.medal_id, me.name AS medal_name,
       count(*)::BIGINT AS matches, sum(a.count)::BIGINT AS total_count
FROM (SELECT DISTINCT * FROM medals_matches_players) a JOIN medals me ON a.medal_id = me.medal_id
GROUP BY a.player_gamertag, a.medal_id, me.name
"""


def team_results(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Team totals and outcome per (match, team) of team matches; exact repeated rows once."""
    rows = (
        details.dropDuplicates()
        .where(F.col("team_id").isNotNull())
        .join(matches.select("match_id"), "match_id", "left_semi")
    )
    return rows.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("players"),
        F.sum(F.col("player_total_kills").cast("bigint")).cast("bigint").alias("kills"),
        F.sum(F.col("player_total_deaths").cast("bigint")).cast("bigint").alias("deaths"),
        F.sum(F.col("player_total_assists").cast("bigint")).cast("bigint").alias("assists"),
        F.coalesce(F.max(F.col("did_win") == 1), F.lit(False)).alias("won"),
    )


def match_team_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team totals and outcome per team match."""
    details, matches = _read(spark, source_dir, "match_details", "matches")
    return team_results(details, matches)


MATCH_TEAM_RESULTS_SQL = """
SELECT match_id, team_id, count(*)::BIGINT AS players,
       sum(player_total_kills)::BIGINT AS kills, sum(player_total_deaths)::BIGINT AS deaths,
       sum(player_total_assists)::BIGINT AS assists, coalesce(bool_or(did_win = 1), false) AS won
FROM (SELECT DISTINCT * FROM match_details) md
WHERE team_id IS NOT NULL AND match_id IN (SELECT match_id FROM matches)
GROUP BY match_id, team_id
"""

# ---------------------------------------------------------------- approximate reports


def kill_percentiles(details: DataFrame, matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of per-row kills in each playlist.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges the
    summaries of each task, so a heavy playlist costs no more memory than a light one.
    """
    rows = details.select("match_id", "player_total_kills").join(
        matches.select("match_id", "playlist_id"), "match_id"
    )
    q = F.percentile_approx("player_total_kills", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("playlist_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q")
    ).select(
        "playlist_id",
        "rows",
        F.col("_q")[0].cast("int").alias("p50_kills"),
        F.col("_q")[1].cast("int").alias("p90_kills"),
        F.col("_q")[2].cast("int").alias("p99_kills"),
    )


def approx_kill_percentiles_per_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of kills per playlist."""
    details, matches = _read(spark, source_dir, "match_details", "matches")
    return kill_percentiles(details, matches)


def distinct_players_per_map(details: DataFrame, matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct gamertags per map (HyperLogLog++, relative error ``rsd``)."""
    rows = details.select("match_id", "player_gamertag").join(
        matches.where(F.col("mapid").isNotNull()).select("match_id", "mapid"), "match_id"
    )
    return rows.groupBy("mapid").agg(
        F.approx_count_distinct("player_gamertag", rsd).cast("double").alias("players")
    )


def approx_distinct_players_per_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct players per map."""
    details, matches = _read(spark, source_dir, "match_details", "matches")
    return distinct_players_per_map(details, matches)


# ---------------------------------------------------------------- lookups and chains


def awards_with_medal_names(awards: DataFrame, medals: DataFrame) -> DataFrame:
    named = join_lookup(awards, medals.select("medal_id", "name", "classification"), "medal_id")
    return named.select(
        "match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"), "name", "classification"
    )


def medal_awards_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award rows with their medal's name and class, via the broadcast lookup."""
    s = derived_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    awards, medals = _read(s, source_dir, "medals_matches_players", "medals")
    return awards_with_medal_names(awards, medals)


MEDAL_AWARDS_NAMED_SQL = """
SELECT a.match_id, a.player_gamertag, a.medal_id, a.count AS medal_count, me.name, me.classification
FROM medals_matches_players a JOIN medals me ON a.medal_id = me.medal_id
"""


def medals_matching_maps(medals: DataFrame, maps: DataFrame) -> DataFrame:
    m = medals.select("medal_id", "name")
    p = maps.select("mapid", F.col("name").alias("map_name"))
    joined = m.join(broadcast_if_small(p), m["name"] == p["map_name"])
    return joined.select("medal_id", "mapid", "name")


def medals_maps_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medals and maps that share a name."""
    medals, maps = _read(spark, source_dir, "medals", "maps")
    return medals_matching_maps(medals, maps)


MEDALS_MAPS_BY_NAME_SQL = """
SELECT me.medal_id, p.mapid, me.name FROM medals me JOIN maps p ON me.name = p.name
"""


def awards_on_maps(awards: DataFrame, matches: DataFrame, maps: DataFrame) -> DataFrame:
    """Awards placed on their match's map: shuffle join to matches, broadcast join to maps."""
    named = join_chain(
        awards,
        [
            (matches.select("match_id", "mapid"), "match_id", False),
            (maps.select("mapid", F.col("name").alias("map_name")), "mapid", True),
        ],
    )
    return named.select(
        "match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"), "mapid", "map_name"
    )


def awards_to_maps_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award rows placed on their match's map."""
    awards, matches, maps = _read(spark, source_dir, "medals_matches_players", "matches", "maps")
    return awards_on_maps(awards, matches, maps)


AWARDS_TO_MAPS_CHAIN_SQL = """
SELECT a.match_id, a.player_gamertag, a.medal_id, a.count AS medal_count, m.mapid, p.name AS map_name
FROM medals_matches_players a JOIN matches m ON a.match_id = m.match_id JOIN maps p ON m.mapid = p.mapid
"""

# ---------------------------------------------------------------- bucketed tables

BUCKETED_TABLES = ("match_details", "matches", "medals_matches_players")
BUCKETS = 16


def bucketed_name(table: str) -> str:
    return f"{table}_by_match"


def store_bucketed(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    buckets: int = BUCKETS,
    tables: tuple[str, ...] = BUCKETED_TABLES,
) -> None:
    """Store match fact tables as catalog tables bucketed on ``match_id``.

    A table that was built from the same files, as they are now, is kept.
    """
    folder = folder or run_folder(spark, "bucketed")
    for t in tables:
        source, name = read_table(spark, source_dir, t), bucketed_name(t)
        version = f"{file_version(source)}/{buckets}"
        if not is_built_from(spark, name, version):
            sink_bucketed(source, name, "match_id", buckets, f"{folder}/{t}")
            mark_built_from(spark, name, version)


def bucketed_table_stats(spark: SparkSession, buckets: int = BUCKETS) -> DataFrame:
    parts = [
        spark.table(bucketed_name(t)).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_distinct("match_id").cast("bigint").alias("distinct_match_ids"),
            F.lit(buckets).cast("int").alias("buckets"),
        )
        for t in BUCKETED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_tables_bucketed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three match fact tables bucketed on match id; report their sizes."""
    store_bucketed(spark, source_dir)
    return bucketed_table_stats(spark)


MATCH_TABLES_BUCKETED_SQL = """
SELECT 'match_details' AS table_name, count(*)::BIGINT AS row_count,
       count(DISTINCT match_id)::BIGINT AS distinct_match_ids, 16 AS buckets FROM match_details
UNION ALL
SELECT 'matches', count(*)::BIGINT, count(DISTINCT match_id)::BIGINT, 16 FROM matches
UNION ALL
SELECT 'medals_matches_players', count(*)::BIGINT, count(DISTINCT match_id)::BIGINT, 16
FROM medals_matches_players
"""

_BUCKET_JOIN_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def bucketed_three_way_join(spark: SparkSession) -> DataFrame:
    """details x matches x awards on ``match_id`` over the bucketed tables: no exchange.

    Built in a derived session with automatic broadcasting off, so both joins plan
    as sort-merge joins that read matching buckets side by side.
    """
    s = derived_session(spark, _BUCKET_JOIN_SETTINGS)
    md = s.table(bucketed_name("match_details")).alias("md")
    m = s.table(bucketed_name("matches")).alias("m")
    mp = s.table(bucketed_name("medals_matches_players")).alias("mp")
    joined = md.join(m, F.col("md.match_id") == F.col("m.match_id")).join(
        mp, F.col("md.match_id") == F.col("mp.match_id")
    )
    return joined.select(
        F.col("md.match_id").alias("match_id"),
        F.col("md.player_gamertag").alias("md_player_gamertag"),
        F.col("md.player_total_kills"),
        F.col("m.playlist_id"),
        F.col("m.mapid"),
        F.col("mp.player_gamertag").alias("mp_player_gamertag"),
        F.col("mp.medal_id"),
        F.col("mp.count").alias("medal_count"),
    )


def match_bucketed_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Details x matches x awards on match id over the bucketed tables."""
    store_bucketed(spark, source_dir)
    return bucketed_three_way_join(spark)


MATCH_BUCKETED_JOIN_SQL = """
SELECT md.match_id, md.player_gamertag AS md_player_gamertag, md.player_total_kills,
       m.playlist_id, m.mapid, mp.player_gamertag AS mp_player_gamertag, mp.medal_id,
       mp.count AS medal_count
FROM match_details md JOIN matches m ON md.match_id = m.match_id
JOIN medals_matches_players mp ON md.match_id = mp.match_id
"""


def bucketed_join_by_player(spark: SparkSession) -> DataFrame:
    """Each player's detail row joined to their own awards and the match, over the bucketed tables.

    The join keys (match, player) extend the bucket key; with
    ``requireAllClusterKeysForCoPartition`` off, bucketing on ``match_id`` alone
    satisfies the join and neither side is shuffled.
    """
    s = derived_session(
        spark, {**_BUCKET_JOIN_SETTINGS, "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
    md = s.table(bucketed_name("match_details")).alias("md")
    m = s.table(bucketed_name("matches")).alias("m")
    mp = s.table(bucketed_name("medals_matches_players")).alias("mp")
    joined = md.join(
        mp,
        (F.col("md.match_id") == F.col("mp.match_id"))
        & (F.col("md.player_gamertag") == F.col("mp.player_gamertag")),
    ).join(m, F.col("md.match_id") == F.col("m.match_id"))
    return joined.select(
        F.col("md.match_id").alias("match_id"),
        F.col("md.player_gamertag").alias("player_gamertag"),
        F.col("md.player_total_kills"),
        F.col("mp.medal_id"),
        F.col("mp.count").alias("medal_count"),
        F.col("m.playlist_id"),
        F.col("m.mapid"),
    )


def match_bucketed_join_by_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's match row joined to their own awards and the match, over the bucketed tables."""
    store_bucketed(spark, source_dir)
    return bucketed_join_by_player(spark)


MATCH_BUCKETED_JOIN_BY_PLAYER_SQL = """
SELECT md.match_id, md.player_gamertag, md.player_total_kills, mp.medal_id, mp.count AS medal_count,
       m.playlist_id, m.mapid
FROM match_details md
JOIN medals_matches_players mp ON md.match_id = mp.match_id AND md.player_gamertag = mp.player_gamertag
JOIN matches m ON md.match_id = m.match_id
"""

# ---------------------------------------------------------------- integrity


def _repeats(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each set of exactly equal rows."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("offending_rows"))
    )


def integrity_checks(
    details: DataFrame, matches: DataFrame, awards: DataFrame, medals: DataFrame, maps: DataFrame
) -> DataFrame:
    """Offending-row counts of the referential and repeat checks, one row per check."""

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("offending_rows")).select(
            F.lit(name).alias("check"), "offending_rows"
        )

    def named(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check"), "offending_rows")

    checks = [
        counted("details_without_match", details.join(matches.select("match_id"), "match_id", "left_anti")),
        counted("matches_without_details", matches.join(details.select("match_id"), "match_id", "left_anti")),
        counted(
            "awards_without_details",
            awards.join(details.select("match_id", "player_gamertag"), ["match_id", "player_gamertag"], "left_anti"),
        ),
        counted(
            "unknown_medal",
            awards.join(broadcast_if_small(medals.select("medal_id")), "medal_id", "left_anti"),
        ),
        counted(
            "unknown_map",
            matches.where(F.col("mapid").isNotNull()).join(
                broadcast_if_small(maps.select("mapid")), "mapid", "left_anti"
            ),
        ),
        counted("null_map", matches.where(F.col("mapid").isNull())),
        named("repeated_detail_rows", _repeats(details)),
        named("repeated_award_rows", _repeats(awards)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def match_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending-row counts of the referential and repeat checks on the match tables."""
    details, matches, awards, medals, maps = _read(
        spark, source_dir, "match_details", "matches", "medals_matches_players", "medals", "maps"
    )
    return integrity_checks(details, matches, awards, medals, maps)


MATCH_INTEGRITY_CHECK_SQL = """
SELECT 'details_without_match' AS "check", count(*)::BIGINT AS offending_rows
FROM match_details WHERE match_id NOT IN (SELECT match_id FROM matches)
UNION ALL
SELECT 'matches_without_details', count(*)::BIGINT
FROM matches WHERE match_id NOT IN (SELECT match_id FROM match_details)
UNION ALL
SELECT 'awards_without_details', count(*)::BIGINT FROM medals_matches_players a
WHERE NOT EXISTS (SELECT 1 FROM match_details d
                  WHERE d.match_id = a.match_id AND d.player_gamertag = a.player_gamertag)
UNION ALL
SELECT 'unknown_medal', count(*)::BIGINT FROM medals_matches_players
WHERE medal_id NOT IN (SELECT medal_id FROM medals)
UNION ALL
SELECT 'unknown_map', count(*)::BIGINT FROM matches
WHERE mapid IS NOT NULL AND mapid NOT IN (SELECT mapid FROM maps)
UNION ALL
SELECT 'null_map', count(*)::BIGINT FROM matches WHERE mapid IS NULL
UNION ALL
SELECT 'repeated_detail_rows', ((SELECT count(*) FROM match_details)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM match_details)))::BIGINT
UNION ALL
SELECT 'repeated_award_rows', ((SELECT count(*) FROM medals_matches_players)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM medals_matches_players)))::BIGINT
"""
