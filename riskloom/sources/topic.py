"""The raw transaction topic: reading, validation, parsing and keyed serialization.

Records carry a JSON payload.  Validation runs entirely on Spark's variant type:
``try_parse_json`` gives a typed tree per record, and each field's JSON type is
read with ``schema_of_variant``, so a quoted number, an explicit null and a
missing field can all be told apart without any Python per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import json_object
from riskloom.functions.constants import MERCHANT_CATEGORIES
from riskloom.sources.tables import read_table

TOPIC_COLUMNS = ("msg_key", "msg_value", "topic_partition", "msg_offset", "broker_ts")

TRANSACTION_COLUMNS = (
    "event_id", "timestamp", "card_id", "merchant_id", "merchant_category", "amount",
    "currency", "country_code", "pos_type", "mcc",
)

# Fields a transaction must carry (event_id and currency have defaults).
REQUIRED_FIELDS = (
    "timestamp", "card_id", "merchant_id", "merchant_category", "amount", "country_code",
    "pos_type", "mcc",
)

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
_ISO_TIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
             r"(Z|z|[+-]\d{2}(:?\d{2})?)?$")
_HAS_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def read_topic(spark: SparkSession, base: str) -> DataFrame:
    """The topic as stored: one row per delivered record, and a few records twice."""
    return read_table(spark, base, "txn_messages").select(*TOPIC_COLUMNS)


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): two are the same record stored twice.

    Best applied late, to narrow columns, as it shuffles what it is given.
    """
    return records.dropDuplicates(["topic_partition", "msg_offset"])


def _sub(name: str) -> Column:
    """The staged sub-variant of one top-level payload field (null when absent)."""
    return F.col(f"__f_{name}")


def _jtype(name: str) -> Column:
    return F.col(f"__t_{name}")


def _get(name: str, target: str) -> Column:
    return F.expr(f"try_variant_get(__f_{name}, '$', '{target}')")


def _string_of(name: str) -> Column:
    return _get(name, "string")


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _stage_fields(records: DataFrame, value_col: str) -> DataFrame:
    """Parse each payload once, then pull each field's sub-variant and JSON type once.

    Separate projections keep Spark from re-parsing the payload for every
    reference to a field.
    """
    keep = [F.col(c) for c in records.columns]
    parsed = records.select(*keep, json_object(value_col).alias("__v"))
    subs = parsed.select(*keep, "__v", *[F.expr(f"try_variant_get(__v, '$.{n}', 'variant')").alias(f"__f_{n}")
                                        for n in TRANSACTION_COLUMNS])
    return subs.select("*", *[F.expr(f"schema_of_variant(__f_{n})").alias(f"__t_{n}") for n in TRANSACTION_COLUMNS])


def with_payload_checks(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``errors`` (sorted rule codes) and the parsed field values to each record.

    Codes: ``not_json`` alone when the value is not a JSON object; otherwise
    ``missing_F`` for a required field that is absent or null and ``bad_F`` for a
    present value of the wrong type or domain.
    """
    base_cols = records.columns
    df = _stage_fields(records, value_col)
    is_object = F.col("__v").isNotNull()

    def present(n):
        return _sub(n).isNotNull()

    def is_null(n):
        return _jtype(n) == "VOID"

    def usable(n):
        return present(n) & ~is_null(n)

    checks = [F.when(~present(n) | is_null(n), F.lit(f"missing_{n}")) for n in REQUIRED_FIELDS]
    for n in ("card_id", "merchant_id", "country_code", "pos_type"):
        checks.append(F.when(usable(n) & (_jtype(n) != "STRING"), F.lit(f"bad_{n}")))
    for n in ("event_id", "currency"):
        checks.append(F.when(present(n) & (is_null(n) | (_jtype(n) != "STRING")), F.lit(f"bad_{n}")))

    ts_text = _string_of("timestamp")
    ts_ok = (_jtype("timestamp") == "STRING") & ts_text.rlike(_ISO_TIME) & _parse_iso(ts_text).isNotNull()
    checks.append(F.when(usable("timestamp") & ~ts_ok, F.lit("bad_timestamp")))

    cat_ok = (_jtype("merchant_category") == "STRING") & _string_of("merchant_category").isin(*MERCHANT_CATEGORIES)
    checks.append(F.when(usable("merchant_category") & ~cat_ok, F.lit("bad_merchant_category")))

    amt_type = _jtype("amount")
    amt_text = _string_of("amount")
    amt_is_text = (amt_type == "STRING") & amt_text.rlike(_NUMBER_TEXT)
    amt_double = F.when(_is_number_type(amt_type), _get("amount", "double")) \
        .when(amt_is_text, F.trim(amt_text).try_cast("double"))
    amt_ok = amt_double.isNotNull() & (amt_double > 0) & ~F.isnan(amt_double)
    checks.append(F.when(usable("amount") & ~amt_ok, F.lit("bad_amount")))

    mcc_type = _jtype("mcc")
    mcc_int = F.when(mcc_type.isin(*_INT_TYPES), _get("mcc", "int")) \
        .when((mcc_type == "STRING") & _string_of("mcc").rlike(_INTEGER_TEXT), F.trim(_string_of("mcc")).try_cast("int"))
    checks.append(F.when(usable("mcc") & mcc_int.isNull(), F.lit("bad_mcc")))

    errors = F.when(~is_object, F.array(F.lit("not_json"))) \
        .otherwise(F.array_sort(F.array_compact(F.array(*checks))))

    # Amount: exact decimal of the JSON text rounded half away from zero to 2 places.
    amt_decimal = F.when(_is_number_type(amt_type) & (amt_type != "DOUBLE") & (amt_type != "FLOAT"),
                         _get("amount", "decimal(38,12)")) \
        .when(amt_is_text, F.trim(amt_text).try_cast("decimal(38,12)"))
    amount = F.coalesce(F.round(amt_decimal, 2).cast("double"), F.round(amt_double, 2))

    parsed = F.struct(
        _string_of("event_id").alias("event_id"),
        _parse_iso(ts_text).alias("timestamp"),
        _string_of("card_id").alias("card_id"),
        _string_of("merchant_id").alias("merchant_id"),
        _string_of("merchant_category").alias("merchant_category"),
        amount.alias("amount"),
        F.coalesce(_string_of("currency"), F.lit("USD")).alias("currency"),
        _string_of("country_code").alias("country_code"),
        _string_of("pos_type").alias("pos_type"),
        mcc_int.alias("mcc"),
    )
    # Exploding the one-element array keeps later filters on ``errors`` above this
    # projection; pushed below it, they would repeat the parsing for every reference.
    checked = df.select(*base_cols, errors.alias("errors"), parsed.alias("parsed"))
    return checked.select(*base_cols, F.inline(F.array(F.struct("errors", "parsed"))))


def _parse_iso(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without an offset is read as UTC."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def checked_records(records: DataFrame) -> DataFrame:
    """Each record with its ``outcome``, valid or rejected, and the sorted list of rules it breaks.

    A valid record carries its transaction, a rejected one its payload.
    """
    valid = F.size("errors") == 0
    return with_payload_checks(records).select(
        "topic_partition", "msg_offset", "broker_ts", "msg_key", "errors",
        F.when(valid, F.col("parsed")).alias("transaction"), F.when(~valid, F.col("msg_value")).alias("payload"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"))


def validate_transactions(records: DataFrame) -> DataFrame:
    """One row per record: position, ``valid`` and the sorted list of broken rules."""
    return verdicts(checked_records(records))


def verdicts(checked: DataFrame) -> DataFrame:
    return dedupe_records(checked.select("topic_partition", "msg_offset", (F.col("outcome") == "valid").alias("valid"), "errors"))


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records with parsed fields, rejected records with their errors)."""
    checked = with_payload_checks(records)
    valid = checked.where(F.size("errors") == 0)
    rejected = checked.where(F.size("errors") > 0).select(*TOPIC_COLUMNS, "errors")
    return valid, rejected


def parsed_records(records: DataFrame) -> DataFrame:
    """Valid records as typed transactions, one row per delivery (no event de-duplication).

    A missing event_id becomes the MD5 of the payload, so redeliveries agree.
    """
    valid, _ = split_valid(records)
    return valid.select(
        F.coalesce(F.col("parsed.event_id"), F.md5(F.col("msg_value"))).alias("event_id"),
        *[F.col(f"parsed.{c}").alias(c) for c in TRANSACTION_COLUMNS[1:]],
        "topic_partition", "msg_offset", "broker_ts",
    )


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the smallest (topic_partition, msg_offset)."""
    rest = [c for c in parsed.columns if c not in ("event_id", "topic_partition", "msg_offset")]
    first = parsed.groupBy("event_id").agg(
        F.min(F.struct("topic_partition", "msg_offset", *rest)).alias("_f"))
    return first.select("event_id", "_f.*").select(*parsed.columns)


def parse_transactions(records: DataFrame) -> DataFrame:
    """Typed, de-duplicated transactions from topic records.

    Records are decoded where they are read.  Only the decoded fields are
    shuffled, once, by event; copies of a record share its event.
    """
    return first_deliveries(parsed_records(records))


def load_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions of the stored topic under ``base``."""
    return parse_transactions(read_topic(spark, base))


def keyed_records(transactions: DataFrame) -> DataFrame:
    """Each transaction as a JSON value keyed by card id, for a keyed topic."""
    value = F.to_json(F.struct(
        "event_id",
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        "card_id", "merchant_id", "merchant_category", "amount", "currency",
        "country_code", "pos_type", "mcc",
    ))
    return transactions.select("event_id", F.col("card_id").alias("record_key"),
                               value.alias("record_value"))


def late_arrival_report(transactions: DataFrame) -> DataFrame:
    """Delivery delay per (partition, broker hour): counts past 1 min, 1 h, 24 h and the maximum."""
    delay = F.floor((F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / F.lit(1000)).cast("long")
    return (transactions
            .select("topic_partition", F.date_trunc("hour", "broker_ts").alias("hour"), delay.alias("d"))
            .groupBy("topic_partition", "hour")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("d") > 60_000).alias("n_late_1m"),
                 F.count_if(F.col("d") > 3_600_000).alias("n_late_1h"),
                 F.count_if(F.col("d") > 86_400_000).alias("n_late_24h"),
                 F.max("d").alias("max_delay_ms")))


def redelivery_report(records: DataFrame) -> DataFrame:
    """Records, first deliveries and redeliveries per (partition, broker day) over valid records."""
    deliveries = parsed_records(records).select(
        "event_id", "topic_partition", "msg_offset", F.to_date("broker_ts").alias("day"))
    deliveries = dedupe_records(deliveries)
    by_event = Window.partitionBy("event_id")
    marked = deliveries.withColumn(
        "_f", F.min(F.struct("topic_partition", "msg_offset")).over(by_event)).withColumn(
        "is_first", (F.col("_f.topic_partition") == F.col("topic_partition"))
        & (F.col("_f.msg_offset") == F.col("msg_offset")))
    return (marked.groupBy("topic_partition", "day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if("is_first").alias("events"),
                 F.count_if(~F.col("is_first")).alias("redelivered")))
