"""Yearly cumulative actor dimension, its type-2 history and analytics over both.

``actor_films`` holds one row per film credit (exact repeats count once). The
stored ``actors`` table holds one partition per ``current_year``: every actor seen
so far, with all films up to that year, a quality class from that year's mean
rating (kept from earlier years when the year has none) and an activity flag.

Two derivations of the same yearly state are used:

* the **yearly step** (:func:`cumulate`) reads the stored previous year and adds one
  year's credits; the backfill chains it year after year, each year reading the year
  before from the table;
* the **one-pass state** (:func:`yearly_states`) derives quality and activity for
  every actor-year straight from per-year aggregates, with no film arrays, in one
  shuffle on ``actorid``. The type-2 history and the analytics run on it, so their
  shuffles carry a few scalars per actor-year rather than growing film lists.
  :func:`snapshot_as_of` is the same idea with the films, used to seed a fresh table
  so a single year needs one real step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    QUALITY_BANDS,
    QUALITY_FALLBACK,
    append_history,
    classify_bands,
    null_safe_differs,
    quality_class,
)
from tidemark.operators.dedup import duplicate_key_report
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import ACTORS, ACTORS_HISTORY, QUALITY_CLASSES
from tidemark.sources.tables import KeyViolation, PeriodTable, rebalance, require_valid

FIRST_YEAR = 1970
LAST_YEAR = 2021
TRACKED = ["quality_class", "is_active"]


def credits(films: DataFrame) -> DataFrame:
    """Film credits with exact repeated rows removed."""
    return films.dropDuplicates()


@dataclass(frozen=True)
class Dimension:
    """Column roles of a cumulative dimension; the defaults describe the actor dimension."""

    key: str = "actorid"
    name: str = "actor"
    items: tuple[str, ...] = ("film", "votes", "rating", "filmid")
    item_order: str = "filmid"
    score: str = "rating"
    period: str = "year"
    history: str = "films"
    label: str = "quality_class"
    active: str = "is_active"
    current: str = "current_year"
    bands: tuple[tuple[float, str], ...] = QUALITY_BANDS
    fallback: str = QUALITY_FALLBACK

    def classify(self, score: Column) -> Column:
        return classify_bands(score, self.bands, self.fallback)


ACTOR = Dimension()


def year_summary(cred: DataFrame, dim: Dimension = ACTOR) -> DataFrame:
    """Per (key, period): the period's items ordered by ``item_order``, mean score and name.

    The name is the greatest in code-point order when a period's rows disagree.
    """
    item = F.struct(*dim.items)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(dim.item_order).alias("o"), item.alias("f"))))
    return cred.groupBy(dim.key, dim.period).agg(
        F.transform(ordered, lambda x: x["f"]).alias("items"),
        F.avg(F.col(dim.score).cast("double")).alias("avg_score"),
        F.max(dim.name).alias("name"),
    )


def cumulate(prev: DataFrame, period_rows: DataFrame, period: int, dim: Dimension = ACTOR) -> DataFrame:
    """The snapshot of ``period`` from the previous snapshot and that period's rows.

    Keyed by ``dim.key`` only: the name follows the latest period with rows, items
    are appended in period order, the label comes from this period's mean score alone
    (kept from the previous snapshot when the period has no scored row), and nothing
    expires.
    """
    p = prev.alias("p")
    t = year_summary(period_rows, dim).alias("t")
    joined = p.join(t, F.col(f"p.{dim.key}") == F.col(f"t.{dim.key}"), "full")
    return joined.select(
        F.coalesce(F.col("t.name"), F.col(f"p.{dim.name}")).alias(dim.name),
        F.coalesce(F.col(f"p.{dim.key}"), F.col(f"t.{dim.key}")).alias(dim.key),
        append_history(F.col(f"p.{dim.history}"), F.col("t.items")).alias(dim.history),
        F.coalesce(dim.classify(F.col("t.avg_score")), F.col(f"p.{dim.label}")).alias(dim.label),
        F.col(f"t.{dim.key}").isNotNull().alias(dim.active),
        F.lit(period).alias(dim.current),
    )


def snapshot_as_of(cred: DataFrame, period: int, dim: Dimension = ACTOR) -> DataFrame:
    """The snapshot of ``period`` built in one pass from all rows up to it."""
    per = year_summary(cred.where(F.col(dim.period) <= period), dim)
    scored_period = F.when(F.col("avg_score").isNotNull(), F.col(dim.period))
    by_period = F.array_sort(F.collect_list(F.struct(dim.period, "items")))
    out = per.groupBy(dim.key).agg(
        F.max_by("name", dim.period).alias(dim.name),
        F.flatten(F.transform(by_period, lambda x: x["items"])).alias(dim.history),
        F.max_by(dim.classify(F.col("avg_score")), scored_period).alias(dim.label),
        (F.max(dim.period) == period).alias(dim.active),
    )
    return out.select(
        dim.name, dim.key, dim.history, dim.label, dim.active, F.lit(period).alias(dim.current)
    )


def actors_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, ACTORS, ["current_year"])


def stage_credits(films: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated credits once, partitioned by year, so each step reads one year."""
    rebalance(credits(films), "year").write.mode("overwrite").partitionBy("year").parquet(path)
    return films.sparkSession.read.schema(films.schema).parquet(path)


def _write_snapshot(
    table: PeriodTable, snap: DataFrame, year: int, checked: bool = True
) -> None:
    if checked:
        table.write_partition(
            snap, keys=["actorid"], domains={"quality_class": QUALITY_CLASSES}, current_year=year
        )
    else:
        table.write_partition(snap, current_year=year)


def step(table: PeriodTable, staged: DataFrame, year: int, checked: bool = True, before: DataFrame | None = None) -> None:
    """Write ``year``'s snapshot from ``before``, by default the stored previous year.

    With ``checked`` the new partition's keys and classes are verified before it is
    written. A chain may pass ``checked=False`` once it has verified its inputs:
    the output then holds each key once by construction (a full join of the key-unique
    previous snapshot with one summary row per key) and only labels of the bands or of
    the previous snapshot.
    """
    prev = table.read(current_year=year - 1) if before is None else before
    _write_snapshot(table, cumulate(prev, staged.where(F.col("year") == year), year), year, checked)


def require_valid_inputs(table: PeriodTable, staged: DataFrame, resume_from: int | None) -> None:
    """Verify what a chain of steps builds on: no staged row without a key, and a stored
    partition the chain resumes from holds each key once with known classes."""
    missing = staged.where(F.col("actorid").isNull()).limit(1).collect()
    if missing:
        raise KeyViolation(f"credits: row without actorid: {missing[0].asDict()}")
    if resume_from is not None:
        require_valid(
            table.read(current_year=resume_from), ["actorid"], {"quality_class": QUALITY_CLASSES}, table.path
        )


def backfill(table: PeriodTable, staged: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> None:
    """Step every year of ``first..last``, resuming at the first year not yet stored.

    Without a stored year before ``first``, that year's snapshot is built in one pass from all
    earlier credits, so actors known only from before still appear.

    The inputs are verified once (see :func:`require_valid_inputs`); every step then
    writes a partition that is valid by construction.
    """
    stored = {p[0] for p in table.stored_partitions()}
    year = first
    while year <= last and year in stored:
        year += 1
    if year > last:
        return
    require_valid_inputs(table, staged, year - 1 if year > first else None)
    for y in range(year, last + 1):
        seed = snapshot_as_of(staged, y - 1) if y == first and y - 1 not in stored else None
        step(table, staged, y, checked=False, before=seed)


def advance_to(table: PeriodTable, staged: DataFrame, year: int) -> None:
    """Store ``year`` with one real step, seeding the year before in one pass when it is missing."""
    if (year - 1,) not in set(table.stored_partitions()):
        _write_snapshot(table, snapshot_as_of(staged, year - 1), year - 1)
    step(table, staged, year)


def _staged(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    return stage_credits(read_table(spark, source_dir, "actor_films"), f"{folder}/credits")


def actors_cumulate_year(spark: SparkSession, source_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Store the actor snapshot of one year (default 2021) from the stored year before; return it."""
    folder = run_folder(spark, "actors")
    table = actors_table(spark, f"{folder}/actors")
    advance_to(table, _staged(spark, source_dir, folder), year)
    return table.read(current_year=year)


def actors_snapshots_all_years(
    spark: SparkSession, source_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR, state: str | None = None
) -> DataFrame:
    """Backfill one stored actor snapshot per year, 1970-2021, each from the stored year before.

    With a ``state`` folder, the table stays there and the next call continues at the first year it lacks.
    """
    folder = run_folder(spark, "actors")
    table = actors_table(spark, f"{state or folder}/actors")
    backfill(table, _staged(spark, source_dir, folder), first, last)
    return table.read()


# ---------------------------------------------------------------- one-pass yearly state


def yearly_states(cred: DataFrame, last: int = LAST_YEAR) -> DataFrame:
    """Quality class, activity and name of every actor in every year from its first credit to ``last``.

    One aggregation per actor collects its (year, class, name) entries, at most one
    per year; array functions then lay out each year of the span, carrying the last
    rated class and the last credited name forward.
    """
    per_year = (
        cred.where(F.col("year") <= last)
        .groupBy("actorid", "year")
        .agg(F.avg(F.col("rating").cast("double")).alias("r"), F.max("actor").alias("name"))
        .select("actorid", "year", quality_class("r").alias("cls"), "name")
    )
    per_actor = per_year.groupBy("actorid").agg(
        F.min("year").alias("first"),
        F.array_sort(F.collect_list(F.struct("year", "cls", "name"))).alias("ys"),
    )
    null_str = F.lit(None).cast("string")

    def state(y: Column) -> Column:
        upto = F.filter(F.col("ys"), lambda e: e["year"] <= y)
        cls = F.aggregate(upto, null_str, lambda acc, e: F.coalesce(e["cls"], acc))
        name = F.aggregate(upto, null_str, lambda acc, e: F.coalesce(e["name"], acc))
        active = F.exists(F.col("ys"), lambda e: e["year"] == y)
        return F.struct(
            y.alias("year"), name.alias("actor"), cls.alias("quality_class"), active.alias("is_active")
        )

    years = F.sequence(F.col("first"), F.lit(last))
    return per_actor.select("actorid", F.inline(F.transform(years, state)))


def _states(spark: SparkSession, source_dir: str, last: int = LAST_YEAR) -> DataFrame:
    return yearly_states(credits(read_table(spark, source_dir, "actor_films")), last)


# ---------------------------------------------------------------- type-2 history


def scd2_runs(
    states: DataFrame,
    as_of: int,
    keys: Sequence[str] = ("actorid",),
    tracked: Sequence[str] = TRACKED,
    period: str = "year",
) -> DataFrame:
    """One row per maximal run of consecutive periods with equal tracked values (NULL equal to NULL).

    A change of value or a missing period starts a run. The window holds one key's
    periods, at most one row per period of the span.
    """
    keys, tracked = list(keys), list(tracked)
    s = states.where(F.col(period) <= as_of)
    w = Window.partitionBy(*keys).orderBy(period)
    prev = [F.lag(c).over(w) for c in tracked]
    prev_period = F.lag(period).over(w)
    starts = (
        prev_period.isNull()
        | (F.col(period) != prev_period + 1)
        | null_safe_differs([F.col(c) for c in tracked], prev)
    )
    marked = s.withColumn("_start", F.when(starts, 1).otherwise(0))
    numbered = marked.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_run").agg(
        *[F.first(c).alias(c) for c in tracked],
        F.min(period).alias("start_year"),
        F.max(period).alias("end_year"),
    ).select(*keys, *tracked, "start_year", "end_year", F.lit(as_of).alias("current_year"))


def history_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, ACTORS_HISTORY, ["current_year"])


def _write_history(table: PeriodTable, hist: DataFrame, year: int) -> None:
    """Store ``year``'s history, worked out once for both the check of its keys and the write.

    Its rows are few and narrow next to the credits behind them; they wait on disk, which takes no memory from tasks.
    Spark doesn't combine small partitions of kept rows, so that is asked for.
    """
    hist = hist.persist(StorageLevel.DISK_ONLY)
    try:
        table.write_partition(rebalance(hist), keys=["actorid", "start_year"], current_year=year)
    finally:
        hist.unpersist()


def actors_scd2_backfill(spark: SparkSession, source_dir: str, as_of: int = LAST_YEAR) -> DataFrame:
    """Type-2 quality and activity history of every actor as of one year, stored as that year's partition."""
    table = history_table(spark, f"{run_folder(spark, 'actors_history')}/history")
    _write_history(table, scd2_runs(_states(spark, source_dir, as_of), as_of), as_of)
    return table.read(current_year=as_of)


def split_open_closed(history: DataFrame, as_of: int) -> tuple[DataFrame, DataFrame]:
    """The rows of a history as of ``as_of`` that are still open (``end_year = as_of``) and closed."""
    return history.where(F.col("end_year") == as_of), history.where(F.col("end_year") < as_of)


def advance_history(
    history: DataFrame,
    snapshot: DataFrame,
    year: int,
    keys: Sequence[str] = ("actorid",),
    tracked: Sequence[str] = TRACKED,
) -> DataFrame:
    """History as of ``year`` from the history as of ``year - 1`` and the snapshot of ``year``.

    Closed rows are copied; an open row is extended when its key is unchanged, kept at
    its old end when the key changed (NULL-safe) or is absent; changed and new keys get
    a ``[year, year]`` row. Every row is stamped ``current_year = year``. One full join
    of the open rows with the snapshot feeds both the kept and the opened rows.
    """
    keys, tracked = list(keys), list(tracked)
    open_rows, closed_rows = split_open_closed(history, year - 1)
    h = open_rows.alias("h")
    snap = snapshot.select(*keys, *tracked).alias("s")
    closed = closed_rows.select(*keys, *tracked, "start_year", "end_year")
    cond = [F.col(f"h.{k}") == F.col(f"s.{k}") for k in keys]
    j = h.join(snap, cond, "full")
    has_open = F.col(f"h.{keys[0]}").isNotNull()
    has_snap = F.col(f"s.{keys[0]}").isNotNull()
    changed = null_safe_differs([F.col(f"h.{c}") for c in tracked], [F.col(f"s.{c}") for c in tracked])
    kept = F.when(
        has_open,
        F.struct(
            *[F.col(f"h.{c}").alias(c) for c in keys + tracked],
            F.col("h.start_year").alias("start_year"),
            F.when(has_snap & ~changed, F.lit(year)).otherwise(F.col("h.end_year")).alias("end_year"),
        ),
    )
    opened = F.when(
        has_snap & (~has_open | changed),
        F.struct(
            *[F.col(f"s.{c}").alias(c) for c in keys + tracked],
            F.lit(year).alias("start_year"),
            F.lit(year).alias("end_year"),
        ),
    )
    moved = j.select(F.explode(F.filter(F.array(kept, opened), lambda x: x.isNotNull())).alias("r")).select("r.*")
    return moved.unionByName(closed).withColumn("current_year", F.lit(year))


def history_step(history: PeriodTable, actors: PeriodTable, year: int) -> None:
    prev = history.read(current_year=year - 1)
    snap = actors.read(current_year=year).select("actorid", *TRACKED)
    _write_history(history, advance_history(prev, snap, year), year)


def history_all_years(
    states: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    keys: Sequence[str] = ("actorid",),
    tracked: Sequence[str] = TRACKED,
) -> DataFrame:
    """Every as-of copy of the type-2 history for ``first..last`` in one pass.

    Runs depend only on earlier periods, so the history as of year Y is the final
    history's runs that start by Y, with the run holding Y cut at Y. Each final run is
    therefore repeated once per as-of year from its start, with ``end_year`` capped at
    that year; no chain of yearly steps is needed.
    """
    keys, tracked = list(keys), list(tracked)
    final = scd2_runs(states, last, keys, tracked)
    as_of = F.explode(F.sequence(F.greatest(F.col("start_year"), F.lit(first)), F.lit(last)))
    return final.select(*keys, *tracked, "start_year", "end_year", as_of.alias("current_year")).select(
        *keys, *tracked, "start_year", F.least("end_year", "current_year").alias("end_year"), "current_year"
    )


def actors_history_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 history table with one as-of copy per year, 1970-2021, stored by as-of year."""
    table = history_table(spark, f"{run_folder(spark, 'actors_history')}/history")
    hist = history_all_years(_states(spark, source_dir, LAST_YEAR), FIRST_YEAR, LAST_YEAR)
    table.write_all(hist, keys=["actorid", "start_year", "current_year"])
    return table.read()


def advance_history_to(history: PeriodTable, actors: PeriodTable, staged: DataFrame, year: int) -> None:
    """Advance the stored history to ``year``, resuming after the last stored year before it.

    A history with no partition before ``year`` is seeded with the backfill as of
    ``year - 1``; each later year reads the stored history of the year before and the
    stored snapshot of its year (stored first when missing).
    """
    stored = [p[0] for p in history.stored_partitions() if p[0] < year]
    if not stored:
        seed_year = year - 1
        _write_history(history, scd2_runs(yearly_states(staged, seed_year), seed_year), seed_year)
        stored = [seed_year]
    snapshots = {p[0] for p in actors.stored_partitions()}
    for y in range(max(stored) + 1, year + 1):
        if y not in snapshots:
            advance_to(actors, staged, y)
            snapshots.add(y)
        history_step(history, actors, y)


def actors_scd2_incremental(spark: SparkSession, source_dir: str, year: int = LAST_YEAR, state: str | None = None) -> DataFrame:
    """Advance the stored type-2 history to one year from the stored history and snapshot.

    With a ``state`` folder, both tables stay there and the next call continues from them.
    """
    folder = run_folder(spark, "actors_history")
    history = history_table(spark, f"{state or folder}/history")
    actors = actors_table(spark, f"{state or folder}/actors")
    advance_history_to(history, actors, _staged(spark, source_dir, folder), year)
    return history.read(current_year=year)


def state_spans(
    states: DataFrame,
    as_of: int,
    keys: Sequence[str] = ("actorid",),
    tracked: Sequence[str] = TRACKED,
    period: str = "year",
) -> DataFrame:
    """First and last period of each key in each distinct tracked state, gaps ignored."""
    return (
        states.where(F.col(period) <= as_of)
        .groupBy(*keys, *tracked)
        .agg(F.min(period).alias("start_year"), F.max(period).alias("end_year"))
    )


def actors_state_spans(spark: SparkSession, source_dir: str, as_of: int = LAST_YEAR) -> DataFrame:
    """First and last year of each actor in each distinct quality and activity state."""
    return state_spans(_states(spark, source_dir, as_of), as_of)


# ---------------------------------------------------------------- analytics


def new_actors(cred: DataFrame, year: int) -> DataFrame:
    """Actors whose first credit is in ``year``, with that year's distinct films and name."""
    in_year = F.col("year") == year
    out = cred.groupBy("actorid").agg(
        F.min("year").alias("_first"),
        F.max(F.when(in_year, F.col("actor"))).alias("actor"),
        F.count_distinct(F.when(in_year, F.col("filmid"))).cast("int").alias("film_count"),
    )
    return out.where(F.col("_first") == year).select("actorid", "actor", "film_count")


def actors_new_in_year(spark: SparkSession, source_dir: str, year: int = 2000) -> DataFrame:
    """Actors whose first credit falls in one year (default 2000), with that year's film count."""
    return new_actors(read_table(spark, source_dir, "actor_films"), year)


def changed_in_year(states: DataFrame, year: int) -> DataFrame:
    """Actors present in ``year - 1`` and ``year`` whose quality or activity changed."""
    w = Window.partitionBy("actorid").orderBy("year")
    s = states.where(F.col("year").between(year - 1, year)).select(
        "actorid", "year", *TRACKED,
        F.lag("year").over(w).alias("_py"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in TRACKED],
    )
    differs = null_safe_differs([F.col(c) for c in TRACKED], [F.col(f"prev_{c}") for c in TRACKED])
    return s.where((F.col("year") == year) & (F.col("_py") == year - 1) & differs).select(
        "actorid", "prev_quality_class", "prev_is_active", "quality_class", "is_active"
    )


def actors_changed_in_year(spark: SparkSession, source_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Actors whose quality or activity differs between one year and the year before."""
    return changed_in_year(_states(spark, source_dir, year), year)


def quality_transitions(states: DataFrame) -> DataFrame:
    """Counts of year-over-year moves between differing quality classes (NULL counts as a class)."""
    w = Window.partitionBy("actorid").orderBy("year")
    s = states.select(
        "year", "quality_class",
        F.lag("year").over(w).alias("_py"),
        F.lag("quality_class").over(w).alias("from_class"),
    )
    moves = s.where((F.col("_py") == F.col("year") - 1) & ~F.col("from_class").eqNullSafe(F.col("quality_class")))
    return moves.groupBy("from_class", F.col("quality_class").alias("to_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions")
    )


def actor_quality_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of year-over-year moves between differing quality classes."""
    return quality_transitions(_states(spark, source_dir, LAST_YEAR))


def active_streaks(cred: DataFrame) -> DataFrame:
    """Each actor's longest run of consecutive credit years (earliest on ties) and active years."""
    years = cred.select("actorid", "year").distinct()
    w = Window.partitionBy("actorid").orderBy("year")
    runs = (
        years.withColumn("_grp", F.col("year") - F.row_number().over(w))
        .groupBy("actorid", "_grp")
        .agg(F.count(F.lit(1)).alias("len"), F.min("year").alias("start"))
    )
    best = runs.groupBy("actorid").agg(
        F.max(F.struct(F.col("len"), (-F.col("start")).alias("neg_start"))).alias("_b"),
        F.sum("len").alias("active_years"),
    )
    return best.select(
        "actorid",
        F.col("_b.len").cast("int").alias("longest_streak"),
        (-F.col("_b.neg_start")).cast("int").alias("streak_start"),
        F.col("active_years").cast("int").alias("active_years"),
    )


def actor_active_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each actor's longest run of consecutive credit years and its count of credit years."""
    return active_streaks(read_table(spark, source_dir, "actor_films"))


def actor_credit_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit keys (actor, film) stored more than once, with their distinct variants."""
    return duplicate_key_report(read_table(spark, source_dir, "actor_films"), ["actorid", "filmid"])


# ---------------------------------------------------------------- the same results in SQL, for DuckDB

_BANDS_SQL = "CASE " + " ".join(f"WHEN r > {b} THEN '{lbl}'" for b, lbl in QUALITY_BANDS) + (
    f" WHEN r IS NOT NULL THEN '{QUALITY_FALLBACK}' END"
)

_STATES_SQL = f"""
(WITH c AS (SELECT DISTINCT * FROM actor_films),
 y AS (SELECT actorid, year, avg(rating::DOUBLE) AS r, max(actor) AS name FROM c GROUP BY 1, 2),
 spine AS (SELECT a.actorid, g.range::INTEGER AS year
           FROM (SELECT actorid, min(year) AS f FROM y GROUP BY 1) a
           JOIN range(1970, 2022) g ON g.range >= a.f)
 SELECT s.actorid, s.year,
        last_value(y.name IGNORE NULLS) OVER w AS actor,
        last_value({_BANDS_SQL} IGNORE NULLS) OVER w AS quality_class,
        y.actorid IS NOT NULL AS is_active
 FROM spine s LEFT JOIN y ON s.actorid = y.actorid AND s.year = y.year
 WINDOW w AS (PARTITION BY s.actorid ORDER BY s.year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def _snapshots_sql(year_filter: str) -> str:
    return f"""
SELECT s.actor, s.actorid,
       (SELECT list({{'film': c.film, 'votes': c.votes, 'rating': c.rating, 'filmid': c.filmid}}
                    ORDER BY c.year, c.filmid)
        FROM (SELECT DISTINCT * FROM actor_films) c
        WHERE c.actorid = s.actorid AND c.year <= s.year) AS films,
       s.quality_class, s.is_active, s.year AS current_year
FROM {_STATES_SQL} s WHERE {year_filter}
"""


ACTORS_CUMULATE_YEAR_SQL = _snapshots_sql("s.year = 2021")
ACTORS_SNAPSHOTS_ALL_YEARS_SQL = _snapshots_sql("true")


def _runs_sql(as_of: int) -> str:
    return f"""
(WITH s AS (SELECT * FROM {_STATES_SQL} t WHERE year <= {as_of}),
 m AS (SELECT *, CASE WHEN lag(year) OVER w IS NULL
                        OR lag(quality_class) OVER w IS DISTINCT FROM quality_class
                        OR lag(is_active) OVER w IS DISTINCT FROM is_active THEN 1 ELSE 0 END AS brk
       FROM s WINDOW w AS (PARTITION BY actorid ORDER BY year)),
 r AS (SELECT *, sum(brk) OVER (PARTITION BY actorid ORDER BY year
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
 SELECT actorid, any_value(quality_class) AS quality_class, any_value(is_active) AS is_active,
        min(year)::INTEGER AS start_year, max(year)::INTEGER AS end_year, {as_of} AS current_year
 FROM r GROUP BY actorid, run)
"""


ACTORS_SCD2_BACKFILL_SQL = f"SELECT * FROM {_runs_sql(2021)} x"

ACTORS_HISTORY_ALL_YEARS_SQL = f"""
WITH s AS (SELECT t.*, g.range::INTEGER AS as_of FROM {_STATES_SQL} t JOIN range(1970, 2022) g ON t.year <= g.range),
m AS (SELECT *, CASE WHEN lag(year) OVER w IS NULL
                       OR lag(quality_class) OVER w IS DISTINCT FROM quality_class
                       OR lag(is_active) OVER w IS DISTINCT FROM is_active THEN 1 ELSE 0 END AS brk
      FROM s WINDOW w AS (PARTITION BY actorid, as_of ORDER BY year)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY actorid, as_of ORDER BY year
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT actorid, any_value(quality_class) AS quality_class, any_value(is_active) AS is_active,
       min(year)::INTEGER AS start_year, max(year)::INTEGER AS end_year, as_of AS current_year
FROM r GROUP BY actorid, as_of, run
"""
ACTORS_SCD2_INCREMENTAL_SQL = ACTORS_SCD2_BACKFILL_SQL

ACTORS_STATE_SPANS_SQL = f"""
SELECT actorid, quality_class, is_active, min(year)::INTEGER AS start_year, max(year)::INTEGER AS end_year
FROM {_STATES_SQL} s GROUP BY 1, 2, 3
"""

ACTORS_NEW_IN_YEAR_SQL = """
SELECT actorid, max(actor) FILTER (WHERE year = 2000) AS actor,
       count(DISTINCT filmid) FILTER (WHERE year = 2000)::INTEGER AS film_count
FROM actor_films GROUP BY actorid HAVING min(year) = 2000
"""

ACTORS_CHANGED_IN_YEAR_SQL = f"""
SELECT b.actorid, a.quality_class AS prev_quality_class, a.is_active AS prev_is_active,
       b.quality_class, b.is_active
FROM {_STATES_SQL} a JOIN {_STATES_SQL} b ON a.actorid = b.actorid AND a.year = 2020 AND b.year = 2021
WHERE a.quality_class IS DISTINCT FROM b.quality_class OR a.is_active IS DISTINCT FROM b.is_active
"""

ACTOR_QUALITY_TRANSITIONS_SQL = f"""
SELECT a.quality_class AS from_class, b.quality_class AS to_class, count(*)::BIGINT AS transitions
FROM {_STATES_SQL} a JOIN {_STATES_SQL} b ON a.actorid = b.actorid AND b.year = a.year + 1
WHERE a.quality_class IS DISTINCT FROM b.quality_class
GROUP BY 1, 2
"""

ACTOR_ACTIVE_STREAKS_SQL = """
WITH y AS (SELECT DISTINCT actorid, year FROM actor_films),
g AS (SELECT actorid, year, year - row_number() OVER (PARTITION BY actorid ORDER BY year) AS grp FROM y),
r AS (SELECT actorid, count(*) AS len, min(year) AS start FROM g GROUP BY actorid, grp)
SELECT actorid, max(len)::INTEGER AS longest_streak, arg_min(start, struct_pack(l := -len, s := start))::INTEGER
       AS streak_start, sum(len)::INTEGER AS active_years
FROM r GROUP BY actorid
"""

ACTOR_CREDIT_DUPLICATES_SQL = """
SELECT actorid, filmid, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM actor_films GROUP BY ALL)
GROUP BY actorid, filmid HAVING sum(copies) > 1
"""
