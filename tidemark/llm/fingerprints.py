"""Document fingerprints that tell how much of a text's wording and its order two documents share.

Order MinHash: a text's word pairs are numbered by occurrence, so repeats count, and hashed. In
each of many slots the two least hashes are taken, one from either half of the slot's hash range,
and hashed together in the order in which they stand in the text. Two texts agree in a slot if they
share both pairs in the same order, which an edit makes less likely the more it changes.
Everything is DataFrame expressions; a text's words are rows, so its length doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.chunks import pieces
from tidemark.session import run_folder
from tidemark.sources.readers import read_table

SLOTS = 64
_PLACE_BITS = 28
_RANGE_IDS = 1_000_000
# Text of one partition; its words, one row each, are sorted in memory.
_PARTITION_BYTES = 4 << 20


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``slots`` for each row of ``texts``: an array of 16-bit hashes, null where a slot is empty.

    ``keys`` identify a row. A null text is an empty one, and all texts without words are alike.
    If ``texts`` is partitioned by one of the keys, nothing is shuffled.
    """
    split = F.split(F.coalesce("text", F.lit("")), "[\\x09-\\x0D ]+")
    pairs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    placed = texts.select(*keys, split.alias("words")).select(*keys, F.posexplode(pairs).alias("place", "pair"))
    again = F.row_number().over(Window.partitionBy("pair", *keys).orderBy("place"))
    hashed = placed.select(*keys, "place", F.xxhash64("pair", again).alias("h"))
    low = (1 << _PLACE_BITS) - 1
    least = hashed.groupBy(*keys, F.col("h").bitwiseAND(2 * SLOTS - 1).cast("int").alias("half")).agg(
        F.min(F.col("h").bitwiseAND(~low).bitwiseOR(F.col("place").cast("long").bitwiseAND(low))).alias("least")
    )
    by_half = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("half", "least"))).alias("least"))

    def slot(k: Column) -> Column:
        a, b = F.try_element_at("least", (2 * k).cast("int")), F.try_element_at("least", (2 * k + 1).cast("int"))
        place, code = (lambda x: x.bitwiseAND(low)), (lambda x: x.bitwiseAND(~low))
        both = F.when(place(a) <= place(b), F.xxhash64(code(a), code(b))).otherwise(F.xxhash64(code(b), code(a)))
        return F.when(a.isNull() & b.isNull(), None).otherwise(F.when(a.isNull() | b.isNull(), F.xxhash64(code(F.coalesce(a, b)))).otherwise(both).bitwiseAND(0xFFFF))

    return by_half.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda k: slot(k).cast("int")).alias("slots"))


def likeness(a: str, b: str) -> Column:
    """The share of slots, of those that either text fills, in which two fingerprints agree."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda s: s))
    filled = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.isNotNull() | y.isNotNull()), lambda s: s))
    return F.when(filled > 0, same / filled).otherwise(1.0)


def as_text(slots: str) -> Column:
    """A fingerprint as text, four hexadecimal digits a slot and dots for an empty one."""
    return F.array_join(F.transform(slots, lambda s: F.coalesce(F.lower(F.lpad(F.hex(s), 4, "0")), F.lit("...."))), "")


def next_ids(docs: DataFrame, per_range: int = _RANGE_IDS) -> DataFrame:
    """``doc_id``, ``next_id`` (the next smaller id; after the least, the greatest) and the size of each text in characters.

    Ids are stored in ranges of about ``per_range``, whose bounds Spark draws from a sample, so it doesn't matter how ids
    are spread. Each range is put in order by itself, and only the ranges' ends are put in order together.
    """
    ids = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).cast("long").alias("n_chars"))
    folder = run_folder(docs.sparkSession, "ids")
    ranges = 1 + docs.count() // per_range
    ids.repartitionByRange(ranges, "doc_id").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranged = docs.sparkSession.read.parquet(folder)
    ends = ranged.groupBy("range").agg(F.max("doc_id").alias("greatest"))
    before = ends.select(
        "range", F.coalesce(F.lag("greatest").over(Window.orderBy("range")), F.max("greatest").over(Window.partitionBy())).alias("before")
    )
    within = F.lag("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranged.withColumn("within", within).join(before, "range").select("doc_id", F.coalesce("within", "before").alias("next_id"), "n_chars")


def with_edited_text(docs: DataFrame) -> DataFrame:
    """Each document with a copy whose second half is the start of the next document, by falling id.

    Returns ``doc_id``, ``next_id``, ``n_chars``, ``text`` and ``edited``. A null text is empty; of rows with the same id one counts.
    Rows without an id have no place in the order and are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    order = next_ids(docs)
    docs = docs.repartition(pieces(docs, _PARTITION_BYTES), "doc_id")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))
    starts = docs.join(wanted, "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("substring(text, 1, half)").alias("start"))
    half = "cast(floor(length(text) / 2) as int)"
    edited = F.expr(f"concat(substring(text, 1, length(text) - {half}), substring(start, 1, {half}))")
    whole = docs.join(order.select("doc_id", "next_id"), "doc_id").join(starts, "doc_id").dropDuplicates(["doc_id"])
    return whole.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, with its likeness to a half-edited copy and to the next document.

    Rows whose ``doc_id`` is null are left out.
    """
    docs = with_edited_text(read_table(spark, source_dir, "documents"))
    versions = F.explode(F.array(F.struct(F.lit(False).alias("changed"), F.col("text")), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text"))))
    info = F.struct("next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    folder = run_folder(spark, "fingerprints")
    texts = docs.select("doc_id", versions.alias("v")).select("doc_id", "v.*")
    slots = fingerprints(texts, "doc_id", "changed").groupBy("doc_id").agg(
        F.max(F.when(~F.col("changed"), F.col("slots"))).alias("own"), F.max(F.when(F.col("changed"), F.col("slots"))).alias("edited")
    )
    docs.select("doc_id", info.alias("info")).join(slots, "doc_id").select("doc_id", "info.*", "own", "edited").write.parquet(folder)
    stored = spark.read.parquet(folder)
    following = stored.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return stored.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )
