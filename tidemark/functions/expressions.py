"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text accepted as a hit time: date, a space or 'T', time, optional fraction.
WALL_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

# Quality bands of the actor dimension: a yearly mean rating above the bound earns the label.
QUALITY_BANDS = ((8.0, "star"), (7.0, "good"), (6.0, "average"))
QUALITY_FALLBACK = "bad"

# Activity bitmap masks over a 32-bit layout whose top bit is the as-of day.
WEEKLY_MASK = 0xFE000000  # ages 0-6
DAILY_MASK = 0x80000000  # age 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(text: Column | str) -> Column:
    """Parse wall-clock text to ``timestamp_ntz`` (no time-zone shift); NULL when it does not parse."""
    t = _col(text)
    return F.when(
        t.rlike(WALL_TIME_PATTERN),
        F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"),
    )


def clock_minutes(text: Column | str) -> Column:
    """``'MM:SS'`` as MM + SS / 60, a bare whole number as itself, anything else NULL."""
    t = _col(text)
    minutes = F.split_part(t, F.lit(":"), F.lit(1)).try_cast("double")
    seconds = F.split_part(t, F.lit(":"), F.lit(2)).try_cast("double")
    return (
        F.when(t.rlike(r"\A\d+:\d+\z"), minutes + seconds / 60.0)
        .when(t.rlike(r"\A\d+\z"), t.try_cast("double"))
    )


def contains_token(text: Column | str, token: str) -> Column:
    """Case-sensitive substring test; NULL text gives false."""
    return F.coalesce(F.instr(_col(text), token) > 0, F.lit(False))


def classify_bands(score: Column | str, bands: Sequence[tuple[float, str]], fallback: str) -> Column:
    """The label of the first band whose lower bound ``score`` exceeds, else ``fallback``;
    NULL stays NULL. Bands are listed from the highest bound down."""
    s = _col(score)
    expr = None
    for bound, label in bands:
        expr = F.when(s > bound, label) if expr is None else expr.when(s > bound, label)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(fallback))


def quality_class(score: Column | str) -> Column:
    """Map a mean rating to star, good, average or bad; NULL stays NULL."""
    return classify_bands(score, QUALITY_BANDS, QUALITY_FALLBACK)


def append_history(old: Column | str, new: Column | str) -> Column:
    """``old`` followed by ``new``; a NULL side yields the other."""
    o, n = _col(old), _col(new)
    return F.coalesce(F.concat(o, n), o, n)


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the timestamp's date."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def day_weight(age: Column) -> Column:
    """``2^(31 - age)`` as a long: one day's bit in the 32-bit activity layout."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.lit(31) - age).cast("int"))


def datelist_int(dates: Column | str, as_of: Column, window_days: int = 32) -> Column:
    """Pack a date list into a long: bit ``31 - age`` for each date with ``0 <= age < window_days``.

    Out-of-window dates are filtered before shifting, since shift distances wrap.
    """
    if not 1 <= window_days <= 32:
        raise ValueError("window_days must lie in 1..32")
    ages = F.transform(_col(dates), lambda d: F.datediff(as_of, d))
    inside = F.filter(ages, lambda a: (a >= 0) & (a < window_days))
    return F.aggregate(
        F.array_distinct(inside),
        F.lit(0).cast("bigint"),
        lambda acc, a: acc.bitwiseOR(day_weight(a)),
    )


def bit_string(value: Column | str, width: int = 32) -> Column:
    """Binary text of ``value`` left-padded with zeros to ``width`` characters."""
    return F.lpad(F.bin(_col(value)), width, "0")


def parse_bits(text: Column | str) -> Column:
    """A bit-string literal such as ``'1111111000...'`` as a long."""
    return F.conv(_col(text), 2, 10).cast("bigint")


def bits_under_mask(bits: Column | str, mask: int | None = None) -> Column:
    """Number of set bits, optionally only those under ``mask``."""
    b = _col(bits)
    if mask is not None:
        b = b.bitwiseAND(F.lit(mask).cast("bigint"))
    return F.bit_count(b)


def date_series(start: Column | str, end: Column | str) -> Column:
    """The days from ``start`` to ``end``, both included; empty when ``start`` is after ``end``
    (``sequence`` alone would count down)."""
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def array_has_date(dates: Column | str, day: Column) -> Column:
    """Whether the date list holds ``day``; a NULL list gives false."""
    return F.coalesce(F.array_contains(_col(dates), day), F.lit(False))


def referrer_domain(referrer: Column | str) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``:`` or the end."""
    r = _col(referrer)
    return F.when(
        F.instr(r, "://") > 0,
        F.lower(F.regexp_extract(r, r"://([^/?:]*)", 1)),
    )


def url_path(url: Column | str) -> Column:
    """The URL up to, not including, its first ``?``."""
    return F.split_part(_col(url), F.lit("?"), F.lit(1))


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, with NULL equal to NULL and different from any value."""
    out = F.lit(False)
    for a, b in zip(left, right, strict=True):
        out = out | ~a.eqNullSafe(b)
    return out
