"""Basketball box scores: the deduplicated game-detail fact and reports over it.

``game_details`` holds one row per player and game, re-sent copies included, some
with a corrected score. The fact keeps one row per (game, team, player) whose game
exists, adds the game's attributes, a home flag, three absence flags and decimal
minutes, and is stored partitioned by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import clock_minutes, contains_token
from tidemark.operators.dedup import duplicate_key_report, keep_greatest
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.tables import PeriodTable

FACT_KEYS = ["game_id", "team_id", "player_id"]

# Absence notes: a comment containing the token (case-sensitive) sets the flag.
ABSENCE_TOKENS = {"dim_did_not_play": "DNP", "dim_did_not_dress": "DND", "dim_not_with_team": "NWT"}

# Allowed labels of the coded text columns.
START_POSITIONS = ("F", "C", "G")
GAME_STATUSES = ("Final", "Final/OT", "PPD")

BOX_SCORE_COLUMNS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk",
]

FACT_DDL = (
    "game_id bigint, team_id bigint, player_id bigint, game_date_est date, season int, "
    "home_team_id bigint, visitor_team_id bigint, dim_at_home_playing boolean, start_position string, "
    "dim_did_not_play boolean, dim_did_not_dress boolean, dim_not_with_team boolean, comment string, "
    "minutes double, fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, oreb int, dreb int, "
    "reb int, ast int, stl int, blk int, turnovers int, pf int, pts int, plus_minus int"
)


def dedup_box_scores(details: DataFrame, games: DataFrame) -> DataFrame:
    """One row per (game, team, player) of details whose game exists, with game attributes and flags.

    Among a key's rows the greatest by ``pts``, then by the remaining columns in
    table order (NULL lowest) survives, so the result does not depend on input order.
    """
    best = keep_greatest(details, FACT_KEYS, ["pts"])
    g = games.dropDuplicates().select(
        "game_id", "game_date_est", "season", "home_team_id", "visitor_team_id"
    )
    joined = best.join(g, "game_id")
    flags = [contains_token("comment", tok).alias(name) for name, tok in ABSENCE_TOKENS.items()]
    return joined.select(
        *FACT_KEYS,
        "game_date_est",
        "season",
        "home_team_id",
        "visitor_team_id",
        (F.col("team_id") == F.col("home_team_id")).alias("dim_at_home_playing"),
        "start_position",
        *flags,
        "comment",
        clock_minutes("min").alias("minutes"),
        *BOX_SCORE_COLUMNS,
        F.col("TO").alias("turnovers"),
        "pf",
        "pts",
        "plus_minus",
    )


def store_fact(fact: DataFrame, path: str) -> PeriodTable:
    """Overwrite the fact at ``path``, partitioned by season, after checking its key."""
    table = PeriodTable(fact.sparkSession, path, FACT_DDL, ["season"])
    table.write_all(fact, keys=FACT_KEYS)
    return table


def game_details_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the deduplicated box-score fact by season and return it."""
    details = read_table(spark, source_dir, "game_details")
    games = read_table(spark, source_dir, "games")
    table = store_fact(dedup_box_scores(details, games), run_folder(spark, "game_details_fact"))
    return table.read()


_FACT_SQL = """
(WITH g AS (SELECT DISTINCT * FROM games),
 d AS (SELECT *, row_number() OVER (
         PARTITION BY game_id, team_id, player_id
         ORDER BY pts DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_city DESC NULLS LAST,
                  player_name DESC NULLS LAST, nickname DESC NULLS LAST, start_position DESC NULLS LAST,
                  comment DESC NULLS LAST, min DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST,
                  fg_pct DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, fg3_pct DESC NULLS LAST,
                  ftm DESC NULLS LAST, fta DESC NULLS LAST, ft_pct DESC NULLS LAST, oreb DESC NULLS LAST,
                  dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST,
                  blk DESC NULLS LAST, "TO" DESC NULLS LAST, pf DESC NULLS LAST,
                  plus_minus DESC NULLS LAST) AS rn
       FROM game_details)
 SELECT d.game_id, d.team_id, d.player_id, g.game_date_est, g.season, g.home_team_id, g.visitor_team_id,
        d.team_id = g.home_team_id AS dim_at_home_playing, d.start_position,
        coalesce(strpos(d.comment, 'DNP') > 0, false) AS dim_did_not_play,
        coalesce(strpos(d.comment, 'DND') > 0, false) AS dim_did_not_dress,
        coalesce(strpos(d.comment, 'NWT') > 0, false) AS dim_not_with_team,
        d.comment,
        CASE WHEN regexp_full_match(d.min, '[0-9]+:[0-9]+')
               THEN split_part(d.min, ':', 1)::DOUBLE + split_part(d.min, ':', 2)::DOUBLE / 60
             WHEN regexp_full_match(d.min, '[0-9]+') THEN d.min::DOUBLE END AS minutes,
        d.fgm, d.fga, d.fg3m, d.fg3a, d.ftm, d.fta, d.oreb, d.dreb, d.reb, d.ast, d.stl, d.blk,
        d."TO" AS turnovers, d.pf, d.pts, d.plus_minus
 FROM d JOIN g ON d.game_id = g.game_id WHERE d.rn = 1)
"""

GAME_DETAILS_DEDUP_SQL = f"SELECT * FROM {_FACT_SQL} f"


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_box_scores(read_table(spark, source_dir, "game_details"), read_table(spark, source_dir, "games"))


def season_averages(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("pts").isNotNull())
        .groupBy("player_id", "season")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.avg("pts").alias("ppg"),
            F.avg("reb").alias("rpg"),
            F.avg("ast").alias("apg"),
            F.sum("pts").cast("bigint").alias("total_pts"),
        )
    )


def player_season_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring, rebounding and assist averages per player and season."""
    return season_averages(_fact(spark, source_dir))


PLAYER_SEASON_AVERAGES_SQL = f"""
SELECT player_id, season, count(*)::BIGINT AS games, avg(pts)::DOUBLE AS ppg, avg(reb)::DOUBLE AS rpg,
       avg(ast)::DOUBLE AS apg, sum(pts)::BIGINT AS total_pts
FROM {_FACT_SQL} f WHERE pts IS NOT NULL GROUP BY player_id, season
"""


def _any_absence() -> F.Column:
    out = F.lit(False)
    for name in ABSENCE_TOKENS:
        out = out | F.col(name)
    return out


def career_totals(fact: DataFrame) -> DataFrame:
    per_season = fact.groupBy("player_id", "season").agg(
        F.count("pts").alias("games"),
        F.count_if(_any_absence()).alias("absences"),
        F.sum("pts").alias("pts"),
        F.sum("reb").alias("reb"),
        F.sum("ast").alias("ast"),
    )
    zero = F.lit(0).cast("bigint")
    return per_season.groupBy("player_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("seasons"),
        F.sum("games").cast("bigint").alias("games"),
        F.sum("absences").cast("bigint").alias("absences"),
        F.coalesce(F.sum("pts").cast("bigint"), zero).alias("pts"),
        F.coalesce(F.sum("reb").cast("bigint"), zero).alias("reb"),
        F.coalesce(F.sum("ast").cast("bigint"), zero).alias("ast"),
    )


def player_career_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasons, games, absences and point, rebound and assist totals per player."""
    return career_totals(_fact(spark, source_dir))


PLAYER_CAREER_TOTALS_SQL = f"""
SELECT player_id, count(DISTINCT season)::BIGINT AS seasons, count(pts)::BIGINT AS games,
       count(*) FILTER (WHERE dim_did_not_play OR dim_did_not_dress OR dim_not_with_team)::BIGINT AS absences,
       coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(reb), 0)::BIGINT AS reb,
       coalesce(sum(ast), 0)::BIGINT AS ast
FROM {_FACT_SQL} f GROUP BY player_id
"""


def absence_summary(fact: DataFrame) -> DataFrame:
    flags = {name: F.count_if(F.col(name)).cast("bigint") for name in ABSENCE_TOKENS}
    return fact.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("player_games"),
        flags["dim_did_not_play"].alias("did_not_play"),
        flags["dim_did_not_dress"].alias("did_not_dress"),
        flags["dim_not_with_team"].alias("not_with_team"),
        F.count_if(~_any_absence() & F.col("minutes").isNull()).cast("bigint").alias("unparsed_minutes"),
    )


def game_absence_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absence notes and unparsed minutes per team and season."""
    return absence_summary(_fact(spark, source_dir))


GAME_ABSENCE_SUMMARY_SQL = f"""
SELECT team_id, season, count(*)::BIGINT AS player_games,
       count(*) FILTER (WHERE dim_did_not_play)::BIGINT AS did_not_play,
       count(*) FILTER (WHERE dim_did_not_dress)::BIGINT AS did_not_dress,
       count(*) FILTER (WHERE dim_not_with_team)::BIGINT AS not_with_team,
       count(*) FILTER (WHERE NOT (dim_did_not_play OR dim_did_not_dress OR dim_not_with_team)
                        AND minutes IS NULL)::BIGINT AS unparsed_minutes
FROM {_FACT_SQL} f GROUP BY team_id, season
"""


def _played_games(games: DataFrame) -> DataFrame:
    """Distinct games that were played (postponed games have no score)."""
    return games.dropDuplicates(["game_id"]).where(
        F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
    )


def season_records(games: DataFrame) -> DataFrame:
    """Win-loss record per (team, season), each game counted for both of its teams."""
    home_won = F.col("home_team_wins") == 1
    sides = _played_games(games).select(
        "season",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home"), home_won.alias("won")),
                F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("home"), (~home_won).alias("won")),
            )
        ),
    )
    return sides.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if("won").cast("bigint").alias("wins"),
        F.count_if(~F.col("won")).cast("bigint").alias("losses"),
        F.count_if(F.col("won") & F.col("home")).cast("bigint").alias("home_wins"),
        F.count_if(F.col("won") & ~F.col("home")).cast("bigint").alias("away_wins"),
    )


def team_season_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins and losses per team and season, split home and away."""
    return season_records(read_table(spark, source_dir, "games"))


_PLAYED_SQL = """
(SELECT DISTINCT * FROM games WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL)
"""

TEAM_SEASON_RECORDS_SQL = f"""
SELECT team_id, season, count(*)::BIGINT AS games, count(*) FILTER (WHERE won)::BIGINT AS wins,
       count(*) FILTER (WHERE NOT won)::BIGINT AS losses,
       count(*) FILTER (WHERE won AND home)::BIGINT AS home_wins,
       count(*) FILTER (WHERE won AND NOT home)::BIGINT AS away_wins
FROM (SELECT home_team_id AS team_id, season, true AS home, home_team_wins = 1 AS won FROM {_PLAYED_SQL} g
      UNION ALL
      SELECT visitor_team_id, season, false, home_team_wins <> 1 FROM {_PLAYED_SQL} g)
GROUP BY team_id, season
"""


def home_win_rates(games: DataFrame) -> DataFrame:
    return (
        _played_games(games)
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("games"),
            F.count_if(F.col("home_team_wins") == 1).cast("bigint").alias("home_wins"),
        )
        .withColumn("home_win_rate", F.col("home_wins").cast("double") / F.col("games"))
    )


def home_win_rate_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of played games won by the home team per season."""
    return home_win_rates(read_table(spark, source_dir, "games"))


HOME_WIN_RATE_BY_SEASON_SQL = f"""
SELECT season, count(*)::BIGINT AS games, count(*) FILTER (WHERE home_team_wins = 1)::BIGINT AS home_wins,
       (count(*) FILTER (WHERE home_team_wins = 1))::DOUBLE / count(*) AS home_win_rate
FROM {_PLAYED_SQL} g GROUP BY season
"""


def game_details_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-score keys (game, team, player) stored more than once, with their distinct variants."""
    return duplicate_key_report(read_table(spark, source_dir, "game_details"), FACT_KEYS)


GAME_DETAILS_KEY_VIOLATIONS_SQL = """
SELECT game_id, team_id, player_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM game_details GROUP BY ALL)
GROUP BY game_id, team_id, player_id HAVING sum(copies) > 1
"""


def domain_violations(details: DataFrame, games: DataFrame) -> DataFrame:
    """Non-NULL coded values outside their allowed labels, with the rows carrying them."""

    def outside(df: DataFrame, table: str, column: str, labels) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(labels)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )

    return outside(details, "game_details", "start_position", START_POSITIONS).unionByName(
        outside(games, "games", "game_status_text", GAME_STATUSES)
    )


def game_domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded game values outside their allowed labels, with row counts."""
    return domain_violations(read_table(spark, source_dir, "game_details"), read_table(spark, source_dir, "games"))


GAME_DOMAIN_VIOLATIONS_SQL = """
SELECT 'game_details' AS table_name, 'start_position' AS column_name, start_position AS value,
       count(*)::BIGINT AS rows
FROM game_details WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G')
GROUP BY start_position
UNION ALL
SELECT 'games', 'game_status_text', game_status_text, count(*)::BIGINT
FROM games WHERE game_status_text IS NOT NULL AND game_status_text NOT IN ('Final', 'Final/OT', 'PPD')
GROUP BY game_status_text
"""
