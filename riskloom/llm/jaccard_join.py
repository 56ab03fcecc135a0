"""Documents linked by the share of five-word runs that they have in common.

Two documents link when their runs in common are at least 80% of the runs that
either holds.  Each run is a 64-bit checksum, each set of runs a sorted array; texts
with equal sets count as one.

Runs are put in one order for all documents, rare ones first.  Two sets that link share
one of the first runs of each, at most a fifth of the set, so a set is listed under
these only, and of them only under runs that another set holds too.  Most texts are
listed nowhere.

1. *Rarity.*  Sets send their runs to the range of checksums that each falls in, where
   the holders of a run are counted.  Long sets send the lower part of the checksums
   only; runs above it come later in the order, and runs that a sample of the texts
   finds everywhere come last, without being counted.  A pair of sets always falls
   within one of the two layers (short, long), as linked sets differ little in size.
2. *Hubs.*  All sets of a list are compared with its first one.  This joins a large
   family of near copies by a link for each member, not for each pair.
3. *Tiles.*  Lists with sets that are not joined yet are cut into bands of size.
   Within a tile, the places in the lists and the bits in which two bitmaps
   differ bound from above what two sets share.  Pairs that could reach the
   limit are compared exactly.

Where a set is to be compared with several others, it meets one of them first, and then
only those that it is not joined with by then.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.session import checkpointed

RUN = 5
#: Layers: least and largest set, and the share of all checksums whose runs are counted.
LAYERS = [(1, 250, 1.0), (200, None, 0.3)]
#: A run counts as frequent if this share of a sample of so many texts holds it.
SAMPLE, FREQUENT = 1000, 0.02
#: Runs of all texts for each range of checksums; about a third of them are counted there.
RANGE_SIZE = 6_000_000
#: Up to so many ids are sent to every executor to find their texts; beyond that, the texts are shuffled.
FEW_IDS = 1_000_000
#: Order of runs that were not counted: behind those that were, frequent ones last.
LATE, LAST = 2**31 - 2, 2**31 - 1
BITS = 8  # of 64 each, in a bitmap
LOW = -2**63


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


#: A number for each byte of a word; white space has none.
CODES = np.where(np.isin(np.arange(256), list(b" \t\n\v\f\r")), np.uint64(0), _mix(np.arange(1, 257, dtype=np.uint64)))


BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


POWERS, INVERSES = _powers(BASE, 1 << 17), _powers(INVERSE, 1 << 17)


def run_set(text: str) -> np.ndarray:
    """Sorted checksums of a text's distinct five-word runs; with fewer words, that of all words."""
    codes = CODES[np.frombuffer(text.encode().lower(), np.uint8)]
    inside = codes != 0
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    if inside[:1].any():
        starts = np.append(0, starts)
    if not len(starts):
        return np.empty(0, np.int64)
    known = len(codes) <= len(POWERS)
    powers, inverses = (POWERS, INVERSES) if known else (_powers(BASE, len(codes)), _powers(INVERSE, len(codes)))
    # A word's checksum does not depend on where it stands.
    words = _mix(np.add.reduceat(codes * powers[:len(codes)], starts) * inverses[starts])
    length = min(RUN, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i:i + len(total)]
    return np.unique(_mix(total).view(np.int64))


def set_key(runs: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(runs.tobytes()) if len(runs) else None


def bitmap(runs: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of runs falls on it."""
    odd = np.bincount(runs & (64 * BITS - 1), minlength=64 * BITS).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64)


def _share(amount, part: int, whole: int):
    """``part`` of ``whole`` of a number or column, rounded up; exact also in columns, where ``/`` gives doubles."""
    above = part * amount + whole - 1
    return (above - above % whole) / whole


def needed(a, b, percent: int):
    """How many runs sets of ``a`` and ``b`` runs must share to link."""
    return _share(a + b, percent, 100 + percent)


def needed_at_least(size, percent: int):
    """What a set of ``size`` runs must share with any set to link."""
    return _share(size, percent, 100)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def look_ahead(texts: DataFrame) -> tuple[np.ndarray, int]:
    """From a sample: runs that many texts hold, and about how many runs all texts have.

    Both set where runs are counted, never what links.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            runs, held = np.unique(np.concatenate([run_set(t) for t in pdf["text"]] or [np.empty(0, np.int64)]), return_counts=True)
            yield pd.DataFrame({"run": runs, "held": held})

    documents = texts.count()
    share = min(1.0, SAMPLE / max(documents, 1))
    held = checkpointed(texts.sample(share, seed=7).select("text").mapInPandas(parts, "run long, held long")
                        .groupBy("run").agg(F.sum("held").alias("held")))
    often = held.where(F.col("held") > FREQUENT * SAMPLE).select("run")
    total = held.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    return np.array(sorted(r["run"] for r in often.collect()), np.int64), int(total / share)


def sign(texts: DataFrame) -> DataFrame:
    """Each document's id, number of distinct runs, and the key of its set (null without words)."""
    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            signed = [(len(runs), set_key(runs)) for runs in map(run_set, pdf.pop("text"))]
            yield pdf.assign(size=[size for size, _ in signed], key=[key for _, key in signed])

    return texts.mapInPandas(signs, f"id {texts.schema['id'].dataType.simpleString()}, size long, key binary")


def in_layer(runs: np.ndarray, layer: int) -> np.ndarray:
    """The same runs, the last bit telling the layer, so that layers are counted and listed apart."""
    return runs & -2 | layer


def cut_sets(texts: DataFrame, frequent: np.ndarray, ranges: int, percent: int) -> DataFrame:
    """Pieces of the sets: the runs to be counted in the range ``where`` of checksums or,
    under a number below zero, those that fill up the listed ones."""
    borders = np.array([LOW + i * 2**64 // ranges for i in range(1, ranges)], object).astype(np.int64)

    kinds = pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()

    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        *columns, runs = zip(*pieces)
        ends = pa.array(np.append(0, np.cumsum([len(r) for r in runs])), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(runs)))
        return pa.record_batch([*map(pa.array, columns, kinds), lists], ["where", "layer", "key", "size", "counted", "runs"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        pieces = []
        for text in (text for batch in batches for text in batch.column("text")):
            runs = run_set(text.as_py())
            key, size = set_key(runs), len(runs)
            if not size or key in known:
                continue
            if len(known) == 100_000:
                known.clear()
            known.add(key)
            often = np.isin(runs, frequent, assume_unique=True)
            for layer, (least, most, share) in enumerate(LAYERS):
                if size < least or most and size > most:
                    continue
                early = ~often if share == 1 else ~often & (runs < LOW + int(share * 2**64))
                counted = in_layer(runs[early], layer)
                cuts = [0, *np.searchsorted(counted, borders), len(counted)]
                pieces += [(where, layer, key, size, len(counted), counted[a:b]) for where, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                lacking = size - int(needed_at_least(size, percent)) + 1 - len(counted)
                if lacking > 0:
                    late = np.concatenate([runs[~early & ~often], runs[often]])[:lacking]
                    pieces.append((-1 - key[0] * ranges // 256, layer, key, size, len(counted), in_layer(late, layer)))
            if len(pieces) > 10_000:
                yield batch_of(pieces)
                pieces = []
        if pieces:
            yield batch_of(pieces)

    return texts.select("text").mapInArrow(cut, "where int, layer int, key binary, size long, counted long, runs array<long>")


def _held_by_several(frequent: np.ndarray):
    """Of the runs that met in one range: those that several sets hold, with their number.

    Runs are sorted once, without their owners, to find the ones that appear again.
    Then the pieces are looked through batch by batch, so that a range takes little
    more memory than its runs.
    """
    def count(table: pa.Table) -> pa.Table:
        # Equal texts of different tasks sent the same piece.
        names = pd.DataFrame({"key": table["key"].to_pandas(), "layer": table["layer"].to_numpy()})
        table = table.filter(pa.array(~names.duplicated().to_numpy()))
        del names
        if table["where"][0].as_py() < 0:
            held_by = lambda runs: np.where(np.isin(in_layer(runs, 0), in_layer(frequent, 0)), LAST, LATE)
        else:
            runs = np.concatenate([lists.flatten().to_numpy() for lists in table["runs"].chunks])
            runs.sort()
            shared, more = np.unique(runs[1:][runs[1:] == runs[:-1]], return_counts=True)
            del runs
            shared, more = np.append(shared, np.int64(-LOW - 1)), np.append(more, 0)  # so that every search ends at an entry

            def held_by(runs: np.ndarray) -> np.ndarray:
                at = np.searchsorted(shared, runs)
                return np.where(shared[at] == runs, 1 + more[at], 1)

        return pa.Table.from_batches([_counted(batch, held_by) for batch in table.to_batches()])

    return count


def _counted(pieces: pa.RecordBatch, held_by: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """The pieces that have runs held by several sets, with only these runs."""
    lists = pieces.column("runs")
    runs, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    held = held_by(runs)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    kept = held > 1
    several = np.bincount(owner[kept & (held < LATE)], minlength=len(sizes))
    left = np.bincount(owner[kept], minlength=len(sizes))
    pieces, several, left = pieces.filter(pa.array(left > 0)), several[left > 0], left[left > 0]
    ends = np.append(0, np.cumsum(left)).astype(np.int32)
    shared = pa.StructArray.from_arrays([pa.array(held[kept], pa.int64()), pa.array(runs[kept], pa.int64())], ["held", "run"])
    columns = {name: pieces.column(name) for name in ("layer", "key", "size", "counted")}
    return pa.RecordBatch.from_pydict(columns | {"several": pa.array(several, pa.int64()), "shared": pa.ListArray.from_arrays(pa.array(ends), shared)})


def listed_sets(pieces: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """One row per set and run that it is listed under: run, key, size, and the run's place in the set."""
    kinds = "layer int, key binary, size long, counted long, several long, shared array<struct<held: long, run: long>>"
    shared = pieces.groupBy("where").applyInArrow(_held_by_several(frequent), kinds)
    sets = shared.groupBy("layer", "key").agg(
        F.first("size").alias("size"), (F.first("counted") - F.sum("several")).alias("alone"), F.collect_list("shared").alias("shared"))
    # Runs that no other set holds come first; most sets have nothing else among their first runs.
    first = F.col("size") - needed_at_least(F.col("size"), percent) + 1 - F.col("alone")
    ranked = F.slice(F.array_sort(F.flatten("shared")), F.lit(1), first.cast("int"))
    listed = sets.where(first > 0).select("key", "size", "alone", F.posexplode(ranked).alias("at", "one"))
    return listed.select(F.col("one.run").alias("run"), "key", "size", (F.col("alone") + F.col("at") + 1).alias("place"))


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: keys) that link."""
    a, b = (sets.select(F.col("key").alias(c), F.col("runs").alias(f"{c}_runs")) for c in "ab")
    both = pairs.join(a, "a").join(b, "b")
    common = F.size(F.array_intersect("a_runs", "b_runs"))
    union = F.size("a_runs") + F.size("b_runs") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def tile_pairs(listed: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list, of different labels, that could share enough runs by size, places and bitmaps.

    ``listed`` has the columns of ``listed_sets``, ``label``, and whether the set is
    ``outside`` the largest family of its list; ``maps`` has key and bits.  The sets of
    that family are joined already, and meet only those outside.
    """
    rows = listed.join(maps, "key")
    band = F.floor(F.log("size") / F.log(F.lit(1.02 * 100 / percent))).cast("int")
    # The smaller set of a pair is listed under fewer runs, and meets its own band and the next.
    smaller = rows.where(F.col("place") <= F.col("size") - needed(F.col("size"), F.col("size"), percent) + 1).withColumn(
        "band", F.explode(F.array(band, band + 1))).alias("s")
    larger = rows.withColumn("band", band).alias("l")
    s, l = (lambda c: F.col(f"s.{c}")), (lambda c: F.col(f"l.{c}"))
    least = needed(s("size"), l("size"), percent)
    apart: Column = sum((F.bit_count(s("bits")[i].bitwiseXOR(l("bits")[i])) for i in range(BITS)), F.lit(0))
    fits = ((s("label") != l("label")) & (F.struct(s("size"), s("key")) < F.struct(l("size"), l("key")))
            & (1 + F.least(s("size") - s("place"), l("size") - l("place")) >= least)
            & (s("size") + l("size") - apart >= 2 * least))
    same = (s("run") == l("run")) & (s("band") == l("band"))
    outside = smaller.where("outside").join(larger, same & fits)
    inside = smaller.where("not outside").join(larger.where("outside"), same & fits)
    pair = s("key").alias("a"), l("key").alias("b")
    return outside.select(*pair).union(inside.select(*pair)).distinct()


def _with_labels(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the root of each, or itself, as a_label and b_label."""
    for c in "ab":
        label = roots.select(F.col("node").alias(c), F.col("root").alias("_root"))
        pairs = pairs.join(label, c, "left").withColumn(f"{c}_label", F.coalesce("_root", c)).drop("_root")
    return pairs


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) once ``links`` (a, b) join components too.  Only one link between two of them moves on."""
    between = _with_labels(links, roots).select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))
    above = components(checkpointed(between.where("a <> b").distinct()))
    higher = above.select(F.col("node").alias("root"), F.col("root").alias("_higher"))
    return roots.join(higher, "root", "left").select("node", F.coalesce("_higher", "root").alias("root")).unionByName(above)


def join_linked(roots: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``roots`` once those of ``pairs`` (a, b: keys) that link are joined."""
    pairs = checkpointed(pairs)
    first = pairs.groupBy("a").agg(F.min("b").alias("b"))
    roots = checkpointed(joined(roots, compare(first, sets, percent)))
    others = pairs.join(first.withColumnRenamed("b", "first"), "a").where("b <> first").select("a", "b")
    apart = checkpointed(_with_labels(others, roots).where("a_label <> b_label").select("a", "b"))
    return joined(roots, compare(apart, sets, percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: the id column, n_shingles (distinct five-word runs) and component_id.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  A text with one to four words is one run.  Null, empty and blank
    texts have no runs and link with nothing.  Repeated rows stay, each with the
    same result; rows without an id are named by the documents they link with, if
    any has an id.  An empty table gives no rows.
    """
    texts = _texts(docs, id_col, text_col)
    frequent, runs = look_ahead(texts)
    ranges = max(runs // RANGE_SIZE, docs.sparkSession.sparkContext.defaultParallelism)
    signed = checkpointed(sign(texts))
    distinct = checkpointed(signed.where("key is not null").groupBy("key").agg(F.min("id").alias("least"), F.first("size").alias("size")))
    listed = checkpointed(listed_sets(cut_sets(texts, frequent, ranges, percent), frequent, percent))

    hubs = listed.groupBy("run").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last")
    met = checkpointed(listed.join(hubs.drop("last"), "run"))
    wanted = met.select("key").distinct()
    sets = checkpointed(_sets(texts, distinct, wanted))
    pairs = met.where("key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()
    none = pairs.sparkSession.createDataFrame([], "node binary, root binary")
    roots = checkpointed(join_linked(none, pairs, sets, percent))

    labelled = met.drop("hub").join(roots, met.key == roots.node, "left").withColumn("label", F.coalesce("root", "key")).drop("node", "root")
    families = labelled.groupBy("run", "label").agg(F.count(F.lit(1)).alias("members")).groupBy("run").agg(
        F.count(F.lit(1)).alias("families"), F.max_by("label", F.struct("members", "label")).alias("main"))
    left = checkpointed(labelled.join(families.where("families > 1"), "run").withColumn("outside", F.col("label") != F.col("main"))
                        .drop("families", "main"))
    roots = join_linked(roots, tile_pairs(left, sets.select("key", "bits"), percent), sets, percent)
    named = distinct.join(roots, distinct.key == roots.node, "left").select("key", "least", F.coalesce("root", "key").alias("root"))
    classes = named.groupBy("root").agg(F.min("least").alias("component_id"))
    by_key = named.join(classes, "root").select(F.col("key").alias("_key"), "component_id")
    return signed.join(by_key, signed.key == by_key["_key"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _sets(texts: DataFrame, distinct: DataFrame, wanted: DataFrame) -> DataFrame:
    """Runs and bitmap of each wanted key, from one document that has it."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sets = [run_set(text) for text in pdf["text"]]
            yield pd.DataFrame({"key": [set_key(s) for s in sets], "runs": sets,
                                "bits": [bitmap(s) for s in sets]})

    ids = checkpointed(distinct.join(wanted, "key", "left_semi").select(F.col("least").alias("_id")).distinct())
    if ids.count() <= FEW_IDS:
        ids = F.broadcast(ids)
    own = texts.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi").select("text")
    built = own.mapInPandas(build, "key binary, runs array<long>, bits array<long>")
    return built.join(wanted, "key", "left_semi").dropDuplicates(["key"])
