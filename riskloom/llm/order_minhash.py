"""Order MinHash fingerprints: texts a few edits apart share much of them.

A text is taken as its runs of five words, each numbered by how often it came
before, so repeats count.  Hashes deal the numbered runs to 64 cells.  Each cell
keeps its two smallest, puts them in the order they have in the text and hashes the
pair.  Moving text around changes the pairs, as editing it does, while plain
MinHash would not notice.  All of it is Spark expressions on the text's own row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ordered import range_borders, range_number

CELL_BITS, RUN_WORDS = 6, 5
#: Low bits of a packed number that hold a place in the text; longer texts share places.
PLACE_BITS = 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value worked out once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _cell(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - CELL_BITS)


def _pack(number: Column, place: Column) -> Column:
    """The high bits of a hash over a place, so that sorting orders by hash, then place."""
    high = F.shiftleft(F.shiftrightunsigned(number, PLACE_BITS), PLACE_BITS)
    return high.bitwiseOR(place.cast("long"))


def _runs(text: Column) -> Column:
    """Hashes of all runs of five words; of the whole text if it is shorter; none without words."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")

    def runs(h: Column) -> Column:
        last = F.size(h) - RUN_WORDS
        many = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(RUN_WORDS)]))
        return F.when(F.size(h) > 0, many).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _numbered(packed: Column) -> Column:
    """Hashes of (run, times it came before), packed with places, from sorted packed runs."""
    key = lambda x: F.shiftrightunsigned(x, PLACE_BITS)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])

    def before(x: Column, i: Column) -> Column:
        # Equal runs are neighbours: a binary search finds how far back they go.
        reach = F.aggregate(steps, F.lit(0), lambda n, s: F.when(
            (i >= n + s) & (key(F.get(packed, i - n - s)) == key(x)), n + s).otherwise(n))
        return F.when((i > 0) & (key(F.get(packed, i - 1)) == key(x)), reach).otherwise(F.lit(0))

    return F.transform(packed, lambda x, i: _pack(F.xxhash64(key(x), before(x, i)),
                                                  x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))


def _pairs(kept: Column) -> Column:
    """For each cell in use, its number and the hash of what it kept, in text order, in 32 bits."""
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    opens = lambda i: (i == 0) | (_cell(F.get(kept, i - 1)) != _cell(F.get(kept, i)))

    def pair(i: Column) -> Column:
        a, b = F.get(kept, i), F.get(kept, i + 1)
        run = lambda x: F.shiftrightunsigned(x, PLACE_BITS)
        both = F.when(b.isNull() | (_cell(b) != _cell(a)), F.xxhash64(run(a))).when(
            place(a) <= place(b), F.xxhash64(run(a), run(b))).otherwise(F.xxhash64(run(b), run(a)))
        return F.shiftleft(_cell(a), 32 - CELL_BITS).bitwiseOR(F.shiftrightunsigned(both, 32 + CELL_BITS))

    places = F.filter(F.sequence(F.lit(0), F.size(kept) - 1), opens)
    return F.when(F.size(kept) > 0, F.transform(places, pair)).otherwise(F.array().cast("array<bigint>"))


def signature(text: Column) -> Column:
    """Up to 64 numbers, one per cell in use, each with its cell in the high bits; a null text is empty."""
    def packed(runs: Column) -> Column:
        wide = F.floor(F.size(runs) / F.lit(1 << PLACE_BITS)).cast("int") + 1
        return F.sort_array(F.transform(runs, lambda h, i: _pack(h, F.floor(i / wide))))

    smallest = lambda v: F.filter(v, lambda x, i: (i < 2) | (_cell(F.get(v, i - 2)) != _cell(x)))
    return let(_runs(F.coalesce(text, F.lit(""))), lambda runs: let(packed(runs), lambda s: let(
        F.sort_array(_numbered(s)), lambda v: let(smallest(v), _pairs))))


def as_text(numbers: Column) -> Column:
    """A signature as hexadecimal digits, eight to a number."""
    return F.array_join(F.transform(numbers, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal cells among those that either text uses; 1 if neither uses any."""
    cells = lambda s: F.transform(s, lambda x: F.shiftright(x, 32 - CELL_BITS))
    used = F.size(F.array_union(cells(a), cells(b)))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)


def with_next(rows: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """``rows`` with ``next_<c>`` from the row that follows by id; the first follows the last.

    The rows are cut into ranges at values that are ids themselves.  So a row
    that opens a range knows it, and goes to the end of the range before as well.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = range_borders(rows, [id_col], ranges)
    first = rows.select(id_col).orderBy(F.col(id_col).asc_nulls_first()).limit(1).collect()
    own = range_number(rows, [id_col], borders)
    place = lambda number, tail: F.struct(number.cast("int").alias("range"), F.lit(tail).alias("tail"))
    opens = F.col(id_col).isin([b[0] for b in borders if b[0] is not None])
    is_first = F.col(id_col).eqNullSafe(F.lit(first[0][0] if first else None))
    places = F.array_compact(F.array(place(own, 0), F.when(opens & ~is_first, place(own - 1, 1)),
                                     F.when(is_first, place(F.lit(len(borders)), 1))))
    order = Window.partitionBy("_at.range").orderBy("_at.tail", F.col(id_col).asc_nulls_first())
    return (rows.select("*", F.explode(places).alias("_at"))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in cols])
            .where("_at.tail = 0").drop("_at"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, and the text with its latter half replaced by the next document's beginning.

    The edit replaces floor(n / 2) of the n code points by as many from the next
    text, or all it has.  One row per document: the id column, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next,
    the likeness to the edited text and to the next one.  Null texts are empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("text"))
    signed = with_next(rows.withColumn("sig", signature(F.col("text"))), "_id", ["text", "sig"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    texts = signed.select("_id", "sig", "next_sig", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"))
    both = texts.select("_id", "n_chars", "sig", "next_sig", F.sha2("edited", 256).alias("edited_sha256"),
                        signature(F.col("edited")).alias("edited_sig"))
    return both.select(F.col("_id").alias(id_col), "n_chars", "edited_sha256", as_text(F.col("sig")).alias("fingerprint"),
                       as_text(F.col("edited_sig")).alias("edited_fingerprint"),
                       likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"),
                       likeness(F.col("sig"), F.col("next_sig")).alias("near_next"))
