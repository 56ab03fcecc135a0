"""Scoring requests: typed decoding, calendar and category encoding, and the 21-feature vector.

Bodies are decoded with Spark's variant type so the declared JSON types can be
enforced per field (a quoted number or a fractional integer is a bad request)
without Python per row.  Absent fields take the service's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import json_object
from riskloom.functions.constants import (
    FEATURE_NAMES, MERCHANT_CATEGORIES, POS_TYPES, UNKNOWN_CATEGORY_CODE, UNKNOWN_POS_CODE, VELOCITY_FIELDS,
)

# Declared request fields: (name, kind, default).  Kinds: str, optstr, optint, int, float.
REQUEST_FIELDS = (
    ("event_id", "str", ""), ("timestamp", "optstr", None), ("timestamp_unix_ms", "optint", None),
    ("timestamp_epoch_ms", "optint", None), ("hour_of_day", "optint", None), ("day_of_week", "optint", None),
    ("card_id", "str", ""), ("merchant_id", "str", ""), ("merchant_category", "str", "other"),
    ("amount", "float", 0.0), ("currency", "str", "USD"), ("country_code", "str", "US"),
    ("pos_type", "str", "chip"), ("mcc", "int", 0),
    *[(f"velocity_{n}", "float", 0.0) for n in VELOCITY_FIELDS],
    ("card_risk_score", "float", 0.0), ("merchant_fraud_rate_30d", "float", 0.0),
    ("merchant_avg_amount", "float", 0.0), ("card_avg_spend_30d", "float", 0.0),
)
_INT32 = ("hour_of_day", "day_of_week")
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_number(t: Column) -> Column:
    return t.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _value(name: str, kind: str) -> Column:
    """The staged field as its type; null where it does not fit."""
    if kind in ("str", "optstr"):
        return F.expr(f"try_variant_get(`__f_{name}`, '$', 'string')")
    if kind in ("int", "optint"):
        exact = F.expr(f"try_variant_get(`__f_{name}`, '$', 'decimal(38,10)')")
        return F.when(exact == F.floor(exact), exact.try_cast("int" if name in _INT32 else "bigint"))
    return F.expr(f"try_variant_get(`__f_{name}`, '$', 'double')")


def _field_ok(name: str, kind: str) -> Column:
    """Absent, or of the right type and in its range; only optional fields may be null."""
    t = F.col(f"__t_{name}")
    typed = t == "STRING" if kind in ("str", "optstr") else _is_number(t)
    right = typed & _value(name, kind).isNotNull()
    return t.isNull() | ((t == "VOID") & F.lit(kind.startswith("opt"))) | ((t != "VOID") & right)


def decode_requests(requests: DataFrame, body: str = "body", key: str = "request_id") -> DataFrame:
    """One row per request: ``valid``, ``reason`` and the decoded fields (null when invalid).

    A body is parsed once and each field taken out once, in projections of their
    own, so that checks and values share them.
    """
    fields = [(name, f"$.{name}", kind) for name, kind, _ in REQUEST_FIELDS]
    fields += [(f"nested_{n}", f"$.velocity.{n}", "float") for n in VELOCITY_FIELDS] + [("velocity", "$.velocity", "object")]
    parsed = requests.select(key, json_object(body).alias("__v"))
    taken = parsed.select(key, F.col("__v").isNotNull().alias("__object"),
                          *[F.expr(f"try_variant_get(__v, '{path}', 'variant')").alias(f"__f_{name}") for name, path, _ in fields])
    typed = taken.select("*", *[F.expr(f"schema_of_variant(`__f_{name}`)").alias(f"__t_{name}") for name, _, _ in fields])

    nested = F.col("__t_velocity").isNotNull() & (F.col("__t_velocity") != "VOID")
    checks = [(name, _field_ok(name, kind)) for name, kind, _ in REQUEST_FIELDS]
    checks.append(("velocity", ~nested | F.col("__t_velocity").startswith("OBJECT")))
    checks += [(f"velocity.{n}", ~nested | _field_ok(f"nested_{n}", "float")) for n in VELOCITY_FIELDS]
    bad = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))
    # Exploding the one-element array keeps later filters on ``valid`` above the checks;
    # pushed below them, they would repeat the decoding of every field.
    verdict = F.struct((F.col("__object") & (F.size("__bad") == 0)).alias("valid"))
    checked = typed.select("*", bad.alias("__bad")).select("*", F.inline(F.array(verdict)))
    reason = F.when(~F.col("__object"), F.lit("not_a_json_object")).when(
        ~F.col("valid"), F.concat(F.lit("wrong_type:"), F.array_join("__bad", ",")))

    values = {}
    for name, kind, default in REQUEST_FIELDS:
        v = _value(name, kind) if default is None else F.coalesce(_value(name, kind), F.lit(default))
        values[f"flat_{name[len('velocity_'):]}" if name.startswith("velocity_") else name] = v
    for n in VELOCITY_FIELDS:
        values[f"nested_{n}"] = F.when(nested, F.coalesce(_value(f"nested_{n}", "float"), F.lit(0.0)))
    order = ["event_id", "timestamp", "timestamp_unix_ms", "timestamp_epoch_ms", "hour_of_day",
             "day_of_week", "card_id", "merchant_id", "merchant_category", "amount", "currency", "country_code",
             "pos_type", "mcc", *[f"nested_{n}" for n in VELOCITY_FIELDS], *[f"flat_{n}" for n in VELOCITY_FIELDS],
             "card_risk_score", "merchant_fraud_rate_30d", "merchant_avg_amount", "card_avg_spend_30d"]
    return checked.select(key, "valid", *[F.when(F.col("valid"), values[c]).alias(c) for c in order], reason.alias("reason"))


def resolve_velocity(decoded: DataFrame, key: str = "request_id") -> DataFrame:
    """Nested velocity value when the record is present and the value non-zero, else the flat field."""
    return decoded.select(key, *[resolved_velocity(n).alias(n) for n in VELOCITY_FIELDS])


def resolved_velocity(n: str) -> Column:
    nested = F.col(f"nested_{n}")
    return F.when(nested.isNotNull() & (nested != 0), nested).otherwise(F.col(f"flat_{n}"))


def calendar_columns(fallback: str = "2025-05-01T00:00:00Z") -> tuple[Column, Column]:
    """(hour_of_day, day_of_week) by priority: explicit pair, epoch milliseconds, ISO wall clock, fallback."""
    explicit = F.col("hour_of_day").isNotNull() & F.col("day_of_week").isNotNull()
    ms = F.coalesce(F.col("timestamp_unix_ms"), F.col("timestamp_epoch_ms"))
    from_ms = F.timestamp_millis(ms)
    wall_text = F.regexp_replace(F.coalesce(F.col("timestamp"), F.lit("")), r"(Z|z|[+-]\d{2}(:?\d{2})?)$", "")
    wall = wall_text.try_cast("timestamp_ntz")
    fb = F.lit(fallback).cast("timestamp")
    hour = (F.when(explicit, F.col("hour_of_day")).when(ms.isNotNull(), F.hour(from_ms))
            .when(wall.isNotNull(), F.hour(wall)).otherwise(F.hour(fb)))
    dow = (F.when(explicit, F.col("day_of_week")).when(ms.isNotNull(), F.weekday(from_ms))
           .when(wall.isNotNull(), F.weekday(wall)).otherwise(F.weekday(fb)))
    return hour.cast("int"), dow.cast("int")


def calendar_features(decoded: DataFrame, fallback: str = "2025-05-01T00:00:00Z", key: str = "request_id") -> DataFrame:
    hour, dow = calendar_columns(fallback)
    return decoded.select(key, hour.alias("hour_of_day"), dow.alias("day_of_week"))


def category_code(c: Column) -> Column:
    """Fixed merchant-category code; any other text (case and spaces count) is 8."""
    m = F.create_map(*[x for i, name in enumerate(MERCHANT_CATEGORIES) for x in (F.lit(name), F.lit(i))])
    return F.coalesce(F.try_element_at(m, c), F.lit(UNKNOWN_CATEGORY_CODE))


def pos_code(c: Column) -> Column:
    """Fixed POS-type code; any other text is 0."""
    m = F.create_map(*[x for i, name in enumerate(POS_TYPES) for x in (F.lit(name), F.lit(i))])
    return F.coalesce(F.try_element_at(m, c), F.lit(UNKNOWN_POS_CODE))


def encode_categories(decoded: DataFrame, key: str = "request_id") -> DataFrame:
    return decoded.select(key, category_code(F.col("merchant_category")).alias("merchant_category_encoded"),
                          pos_code(F.col("pos_type")).alias("pos_type_encoded"))


def ratio_to(amount: Column, avg: Column) -> Column:
    """amount / avg, reading a zero average as 1."""
    return amount / F.when(avg == 0, F.lit(1.0)).otherwise(avg)


def spend_ratios(decoded: DataFrame, key: str = "request_id") -> DataFrame:
    return decoded.select(key, "card_avg_spend_30d", "merchant_avg_amount",
                          ratio_to(F.col("amount"), F.col("card_avg_spend_30d")).alias("amount_vs_avg_ratio"),
                          ratio_to(F.col("amount"), F.col("merchant_avg_amount")).alias("amount_vs_merchant_ratio"))


def request_feature_vectors(decoded: DataFrame, fallback: str = "2025-05-01T00:00:00Z",
                            key: str = "request_id", keep=()) -> DataFrame:
    """The 21 model features, in the fixed order, for every valid request."""
    hour, dow = calendar_columns(fallback)
    cols = {
        "amount": F.col("amount"), "hour_of_day": hour, "day_of_week": dow,
        "merchant_category_encoded": category_code(F.col("merchant_category")),
        "pos_type_encoded": pos_code(F.col("pos_type")),
        **{n: resolved_velocity(n) for n in VELOCITY_FIELDS},
        "card_risk_score": F.col("card_risk_score"), "merchant_fraud_rate_30d": F.col("merchant_fraud_rate_30d"),
        "merchant_avg_amount": F.col("merchant_avg_amount"), "card_avg_spend_30d": F.col("card_avg_spend_30d"),
        "amount_vs_avg_ratio": ratio_to(F.col("amount"), F.col("card_avg_spend_30d")),
        "amount_vs_merchant_ratio": ratio_to(F.col("amount"), F.col("merchant_avg_amount")),
    }
    return decoded.where("valid").select(key, *keep, *[cols[n].cast("double").alias(n) for n in FEATURE_NAMES])
