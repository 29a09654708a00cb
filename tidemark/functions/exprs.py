"""Column expressions shared by the operators.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

#: Capture files are named ``{block}_{ms}.parquet``; this pulls out the ms.
SNAPSHOT_MS_PATTERN = r"_([0-9]+)\.parquet"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Decimal or decimal text as double; malformed text fails under ANSI mode."""
    return _col(c).cast("double")


def notional(price: Column | str, size: Column | str, exact: bool = False) -> Column:
    """Price times size: exact decimal product, or the product of the doubles."""
    if exact:
        return _col(price) * _col(size)
    return to_double(price) * to_double(size)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """Floating division that gives NULL when the divisor is 0 or NULL."""
    return F.try_divide(to_double(a), to_double(b))


def magnitude(c: Column | str) -> Column:
    return F.abs(_col(c))


def tier(c: Column | str, rules: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """First matching rule's label, else ``otherwise`` (NULL falls through)."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: Column | str) -> Column:
    """Midnight UTC of a date as a timestamp, whatever the session zone."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(_col(d), "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Whole weeks from one Monday to a later one."""
    return F.floor(F.datediff(_col(end), _col(start)) / F.lit(7)).cast("long")


def days_before(as_of: Column | str, days: int) -> Column:
    """The day so many days earlier."""
    return F.date_sub(_col(as_of), days)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    width = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def snapshot_ms(file_name: Column | str) -> Column:
    """Capture milliseconds from ``{block}_{ms}.parquet``; NULL when absent or too long."""
    digits = F.regexp_extract(_col(file_name), SNAPSHOT_MS_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("long"))


def coin_from_file(file_name: Column | str) -> Column:
    """Order-book coin: the file stem exactly as stored (``%2F`` stays encoded)."""
    return F.regexp_replace(_col(file_name), r"\.parquet$", "")


def decode_coin(stem: Column | str) -> Column:
    """The real symbol of a file stem: decodes ``%2F`` and other escapes once, keeping ``+``."""
    protected = F.replace(_col(stem), F.lit("+"), F.lit("%2B"))
    return F.url_decode(protected)


def best_level(levels: Column | str, field: str) -> Column:
    """A field of the first (best) level; NULL for an empty side."""
    return F.get(_col(levels), 0).getField(field)


def best_price(levels: Column | str) -> Column:
    return to_double(best_level(levels, "px"))


def level_notional(pxs: Column, szs: Column, keep=None) -> Column:
    """Sum of px × sz over paired price and size text arrays, for levels ``keep(px)`` accepts.

    NULL for an empty side; 0 when no level qualifies.
    """
    pairs = F.zip_with(pxs, szs,
                       lambda p, s: F.struct(to_double(p).alias("p"), to_double(s).alias("s")))
    if keep is not None:
        pairs = F.filter(pairs, lambda x: keep(x["p"]))
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x["p"] * x["s"])
    return F.when(F.size(pxs) > 0, total)


def sum_levels(levels: Column | str, keep=None) -> Column:
    """Sum of px × sz over the levels that ``keep(px)`` accepts; NULL for an empty side.

    Working on the ``px`` and ``sz`` fields alone lets Spark prune the unused
    ``n`` field out of the Parquet scan.
    """
    arr = _col(levels)
    return level_notional(arr.getField("px"), arr.getField("sz"), keep)


def strictly_monotone(levels: Column | str, descending: bool) -> Column:
    """True when the level prices are strictly ordered (vacuously for 0 or 1 level).

    The prices, cast element-wise to double, must equal their own sorted
    distinct values: a repeated price makes the distinct list shorter, so it
    counts as out of order too.  Only built-in array functions are used.
    """
    pxs = _col(levels).getField("px").cast("array<double>")
    ordered = F.array_sort(F.array_distinct(pxs))
    return pxs == (F.reverse(ordered) if descending else ordered)
