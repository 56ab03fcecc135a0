"""Small column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp (floor)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(1000)).cast("long")


def to_cents(amount: Column | str) -> Column:
    """A 2-place money amount as exact integer cents."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * 100, 0).cast("long")


def cents_to_amount(cents: Column) -> Column:
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("double")


def mean_cents_2dp(cents_sum: Column, count: Column) -> Column:
    """Mean of cents values as an amount rounded to 2 places, half up, in exact decimals."""
    mean = cents_sum.cast("decimal(38,0)") / count.cast("decimal(38,0)") / F.lit(100)
    return F.round(mean, 2).cast("double")


def round_half_up(x: Column, places: int) -> Column:
    """Half-up rounding of a double through its shortest decimal text."""
    return F.round(x.cast("decimal(38,18)"), places).cast("double")


def md5_hex(c: Column) -> Column:
    return F.md5(c.cast("string"))


def md5_bucket(key: Column, salt: str) -> Column:
    """Reproducible uniform bucket in [0, 1): first 8 hex digits of md5(salt || key) / 2^32."""
    head = F.substring(F.md5(F.concat(F.lit(salt), key.cast("string"))), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))), F.lit(0.0))


def earliest_row(df, key: list[str], order: list[str]):
    """One row per key: the row smallest in ``order`` (ascending, later columns break ties).

    Written as a grouped ``min_by`` so each task pre-aggregates before the shuffle;
    a key repeated many times never gathers in one place.
    """
    cols = df.columns
    others = [c for c in cols if c not in key]
    agg = df.groupBy(*key).agg(
        F.min_by(F.struct(*others), F.struct(*order)).alias("_first"))
    return agg.select(*key, "_first.*").select(*cols)


def json_object(text: str) -> Column:
    """The JSON object that column ``text`` holds, as a variant; null if it holds anything else or more.

    The parser stops after a first value.  So the text is read as the first of two
    array elements: what follows the object would have to be a comma.
    """
    pair = f"try_parse_json(concat('[', {text}, ',true]'))"
    whole = f"try_variant_get({pair}, '$[1]', 'boolean') AND {text} RLIKE '^\\\\s*[{{]'"
    return F.expr(f"CASE WHEN {whole} THEN try_variant_get({pair}, '$[0]', 'variant') END")
