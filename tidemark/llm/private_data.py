"""Find and sanitise personal data, with the words that would give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Corpus statistics then
find telling terms: a word in the same texts as a protected value discloses it if their
pointwise mutual information comes close to all the information in the value itself. Words that
turn up everywhere say nothing; a name that is hardly seen without one address says who it is,
also in texts without the address. A term needs two different contexts, so copies of one text
are no evidence. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources.readers import read_table

# Kinds in reporting order. The e-mail pattern starts only where a run of address characters starts or the
# last match ended, which finds the same matches without trying every character of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
_OPEN, _MATCH = "\x01", "\x03"
_SKETCHES, _ROWS = 8, 4
_SPAN = "struct<start:int,kind_no:int,end:int,kind:string,value:string>"
_WORD, _WORD_BREAK = r"[\p{L}\p{M}\p{N}]++", r"[^\p{L}\p{M}\p{N}]+"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?!^)(?=.)"), doubled), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.(?!\z)|\z)){4}\z")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, number: int, kind: str) -> Column:
    """All spans of one kind, from the text split at its matches."""
    plain = F.translate(text, _OPEN + _MATCH, "\x02\x02")
    parts = F.split(F.regexp_replace(plain, PATTERNS[kind], f"{_OPEN}{_MATCH}$0{_OPEN}"), _OPEN)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        hit = part.startswith(_MATCH)
        end = state["at"] + F.length(part) - F.when(hit, 1).otherwise(0)
        span = F.struct(state["at"].alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), F.substring(part, 2, 1 << 30).alias("value"))
        return F.struct(end.alias("at"), F.when(hit, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, start, step, lambda state: state["found"])
    needed = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    return F.when(needed, F.filter(found, lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(f"array<{_SPAN}>"))


def pattern_spans(text: Column) -> Column:
    """All spans that the patterns find in ``text``, by start and then kind; positions count characters."""
    return F.sort_array(F.concat(*(_matches(text, n, kind) for n, kind in enumerate(PATTERNS))))


def _words(text: Column) -> Column:
    """The hashes of the distinct words of ``text``, case aside."""
    return F.array_distinct(F.transform(F.filter(F.split(text, _WORD_BREAK), lambda w: w != ""), lambda w: F.xxhash64(F.lower(w))))


def _sketches(text: Column) -> Column:
    """MinHash sketches of the word triples of ``text``: copies with a few edits share one almost surely, other texts hardly ever."""
    words = F.filter(F.split(F.lower(text), _WORD_BREAK), lambda w: w != "")
    triples = F.transform(F.array(words), lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))))
    least = lambda t, k: F.array_min(F.transform(t, lambda x: F.xxhash64(x, k)))
    return F.flatten(F.transform(triples, lambda t: F.transform(F.sequence(F.lit(1), F.lit(_SKETCHES)), lambda n: F.xxhash64(n, *(least(t, n * _ROWS + k) for k in range(_ROWS))))))


def _replaced(spans: str, put: Callable[[Column], Column]) -> Column:
    """``text`` with each of its ``spans`` replaced by what ``put`` makes of it; a span that starts inside another is dropped."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        out = F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], before, put(s)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    return F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.lit(1 << 30))))


def telling_terms(docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """Each ``term`` whose mutual information with a value of ``found`` is at least ``threshold`` of the value's own.

    Terms are looked for in the whole of the texts that hold the value. Copies of one text, also
    edited ones, count once.
    """
    total = float(max(2, docs.count()))
    held = found.select("text_hash", F.explode("base").alias("s")).select("text_hash", F.xxhash64("s.kind", "s.value").alias("value")).distinct()
    held = held.join(held.groupBy("value").agg(F.count("text_hash").alias("texts")).where("texts > 1").select("value"), "value")
    texts = found.dropDuplicates(["text_hash"]).join(held.select("text_hash").distinct(), "text_hash", "left_semi").select("text_hash", _replaced("base", lambda s: F.lit(" ")).alias("text"))
    held = held.join(texts.select("text_hash", F.explode(_sketches(F.col("text"))).alias("sketch")), "text_hash")
    held = held.join(held.groupBy("value", "sketch").agg(F.min("text_hash").alias("first")), ["value", "sketch"]).groupBy("text_hash", "value").agg(F.min("first").alias("context"))
    held = held.join(held.groupBy("value").agg(F.count_distinct("context").alias("of_value")).where("of_value > 1"), "value")
    of_term = docs.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("term").alias("of_term")).where("of_term > 1")
    terms = texts.select("text_hash", F.explode(_words(F.col("text"))).alias("term")).join(of_term, "term")
    information = lambda both: F.log(both * total / (F.col("of_term") * F.col("of_value")))
    enough = threshold * F.log(F.lit(total) / F.col("of_value"))
    # A term can't be met with a value more often than the value itself: most common words end here.
    joint = held.join(terms, "text_hash").where(information(F.col("of_value")) >= enough)
    scored = joint.groupBy("value", "term", "of_value", "of_term").agg(F.count_distinct("context").alias("both"))
    return scored.where((F.col("both") > 1) & (information(F.col("both")) >= enough)).select("term").distinct()


def _term_spans() -> Column:
    """The places in ``text`` of the words whose hashes are in ``terms``, outside the spans of ``base``."""
    parts = F.split(F.regexp_replace(F.translate("text", _OPEN, "\x02"), _WORD, f"{_OPEN}$0{_OPEN}"), _OPEN)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), F.lit(len(PATTERNS)).alias("kind_no"), end.alias("end"), F.lit(TERM).alias("kind"), F.lit(None).cast("string").alias("value"))
        hit = F.array_contains("terms", F.xxhash64(F.lower(part)))
        return F.struct(end.alias("at"), F.when(hit, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    places = F.aggregate(parts, start, step, lambda state: state["found"])
    return F.filter(places, lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))


def find_private_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``text``, ``base`` and ``spans`` for every row of ``docs``; the other columns follow.

    ``base`` are the patterns' spans, ``spans`` those and every place of a telling term: structs with
    ``start``, ``end`` (exclusive, in characters), ``kind`` and, for patterns, ``value``. ``threshold`` is
    the share of a value's information at which a term discloses it. A null text is empty and has none;
    repeated rows each have the same spans, and rows without an id are searched like all others. Of the other
    columns, those named ``base`` and ``spans`` are replaced.
    """
    spark, rest = docs.sparkSession, [c for c in docs.columns if c not in ("doc_id", "text", "base", "spans")]
    # Equal texts have equal spans, so a missing id may share a key with any other row of its text.
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key")
    keyed = docs.select(id_, "text", F.xxhash64("text").alias("text_hash"))
    path = run_folder(spark, "private-data")
    keyed.withColumn("base", pattern_spans(F.col("text"))).where("size(base) > 0").dropDuplicates(["id_key", "text_hash"]).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    telling_terms(docs, found, threshold).write.parquet(f"{path}/terms")
    telling = spark.read.parquet(f"{path}/terms")
    held = keyed.select("id_key", "text_hash", F.explode(_words(F.col("text"))).alias("term")).join(telling, "term")
    terms = held.groupBy("id_key", "text_hash").agg(F.collect_set("term").alias("terms"))
    none = F.array().cast(f"array<{_SPAN}>")
    others = F.struct(F.lit(0), *rest).alias("others")
    rows = docs.select("doc_id", "text", id_, F.xxhash64("text").alias("text_hash"), others)
    rows = rows.join(found.drop("text"), ["id_key", "text_hash"], "left").join(terms, ["id_key", "text_hash"], "left").withColumn("base", F.coalesce("base", none))
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", _term_spans())))
    return rows.select("doc_id", "text", "base", spans.alias("spans"), *(F.col("others")[c].alias(c) for c in rest))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = find_private_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def sanitised(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every span that :func:`find_private_data` finds replaced by its kind in brackets; all other columns are kept."""
    clean = _replaced("spans", lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("columns"))
    found = find_private_data(packed, threshold).withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")))
    return found.select(*(c if c in ("doc_id", "text") else F.col("columns")[c].alias(c) for c in docs.columns))
