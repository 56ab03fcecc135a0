"""Remove text that repeats anywhere in a collection, found by suffix arrays.

A string of 400 bytes counts as repeated if it starts at a second place, in any text.

Texts are too many for one suffix array, so strings that can be equal are brought
together first.  Each string's anchor is the 64-byte piece in it with the smallest
hash; equal strings have equal anchors.  The strings with one anchor are a few
hundred neighbouring ones, and travel as one stretch of text.  Stretches whose
anchor appears at one place only hold no repeats and stay.  The others are dealt to shards by
anchor, and each shard builds the suffix array of its stretches: neighbours that
share 400 bytes are repeats.  The rare anchor whose stretches overfill a shard gets
several, merged by binary search.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.suffix_array import common_prefixes, suffix_array
from riskloom.session import checkpointed

#: Bytes of an anchor, and of the text under one suffix array (about 50 times as much memory).
ANCHOR, SHARD_BYTES = 64, 2_000_000
#: Places looked at together; part of a packed number, so a power of two.
STEP = 1 << 22

_BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype="u8")
_FACTORS = np.random.default_rng(2).integers(1, 1 << 63, 64, dtype="u8") | np.uint64(1)


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` bytes in a row, from hashes of half as many."""
    hashes, width = _BYTE_CODES[data], 1
    while width < size:
        step = min(width, size - width)
        hashes = hashes[:-step] * _FACTORS[width.bit_length()] + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        width += step
    return hashes


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts at which the anchor of the ``length``-byte strings changes, the anchors' hashes, and which moved.

    The same anchor at another place is a move, not a change, so a pattern that
    repeats over and over stays in one piece.
    """
    begins, found, moved = [np.empty(0, "i8")], [np.empty(0, "i8")], [np.empty(0, bool)]
    for at in range(0, max(0, len(data) - length + 1), STEP):
        hashes = window_hashes(data[at:at + STEP + length - 1], ANCHOR)
        # Low bits hold the place, so of equal hashes the first is the smallest.
        least = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype="u8")
        width, span = 1, length - ANCHOR + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = (least & np.uint64((1 << 24) - 1)).astype("i8")
        anchor = hashes[places].view("i8")
        changes = np.append(True, anchor[1:] != anchor[:-1])
        opens = np.flatnonzero(changes)
        begins.append(opens + at)
        found.append(anchor[opens])
        moved.append(np.logical_or.reduceat(np.append(False, places[1:] != places[:-1]) & ~changes, opens))
    return np.concatenate(begins), np.concatenate(found), np.concatenate(moved)


def group_weights(stretches: list[bytes], copies: list[int], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place in the joined stretches: its string's group and the places in it; and the group's weight.

    A place weighs as many copies as its stretch has, or nothing where fewer than
    ``length`` bytes of the stretch follow.
    """
    data = np.frombuffer(b"".join(stretches), np.uint8)
    order = suffix_array(data, length)
    group = np.empty(len(data), "i8")
    group[order] = np.cumsum(common_prefixes(data, order, length) < length)
    sizes = np.array([len(s) for s in stretches])
    weight = np.repeat(copies, sizes)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(data))
    weight[left < length] = 0
    return data, group, np.bincount(group, weight)[group] * (weight > 0)


def repeated_starts(stretches: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """For each distinct stretch, which of its ``length``-byte strings repeat among them all."""
    shards, size = [[]], 0
    for i, s in enumerate(stretches):
        if size + len(s) > SHARD_BYTES and shards[-1]:
            shards.append([])
            size = 0
        shards[-1].append(i)
        size += len(s)
    totals, tables = [], []
    for shard in shards:
        data, group, total = group_weights([stretches[i] for i in shard], [copies[i] for i in shard], length)
        totals.append(total)
        if len(shards) > 1:
            # One entry for each string that the shard holds, in the order of its hash.
            first = np.unique(np.where(total > 0, group, -1), return_index=True)[1]
            first = first[total[first] > 0]
            hashes = window_hashes(data, length)[first]
            by = np.argsort(hashes)
            tables.append((hashes[by], total[first][by]))
    for k, shard in enumerate(shards if len(shards) > 1 else []):
        hashes = window_hashes(np.frombuffer(b"".join(stretches[i] for i in shard), np.uint8), length)
        single = np.flatnonzero(totals[k] == 1)
        for j, (others, _) in enumerate(tables):
            if j != k and len(others):
                at = np.minimum(np.searchsorted(others, hashes[single]), len(others) - 1)
                totals[k][single[others[at] == hashes[single]]] = 2
    out = []
    for shard, total in zip(shards, totals):
        at = 0
        for i in shard:
            out.append(total[at:at + len(stretches[i]) - length + 1] > 1)
            at += len(stretches[i])
    return out


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of true values."""
    edges = np.diff(np.concatenate([[0], starts.astype("i1"), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _find_repeats(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Rows (anchor, key, begin, stretch) in the order of anchors to (key, begin, end) of repeated bytes."""
    def look(pdf: pd.DataFrame) -> pd.DataFrame:
        # Equal stretches have equal anchors, so they enter the suffix array once, with their number.
        which, distinct = pd.factorize(pdf["stretch"])
        found = [runs(r) for r in repeated_starts(list(distinct), np.bincount(which).tolist(), length)]
        counts = np.array([len(a) for a, _ in found])[which]
        row = np.repeat(np.arange(len(pdf)), counts)
        first = np.concatenate([found[w][0] for w in which]) if len(row) else np.empty(0, "i8")
        last = np.concatenate([found[w][1] for w in which]) if len(row) else np.empty(0, "i8")
        begin = pdf["begin"].to_numpy()[row]
        return pdf[["key"]].iloc[row].assign(begin=begin + first, end=begin + last + length)

    waiting, size = [], 0
    for pdf in batches:
        # An anchor's rows stay together: the last one may go on in the next batch.
        ends = np.flatnonzero(np.append(pdf["anchor"].to_numpy()[1:] != pdf["anchor"].to_numpy()[:-1], False)) + 1
        sizes = np.cumsum(pdf["stretch"].map(len).to_numpy())
        done = 0
        if waiting and len(pdf) and waiting[-1]["anchor"].iloc[-1] != pdf["anchor"].iloc[0] and size >= SHARD_BYTES:
            yield look(pd.concat(waiting))
            waiting, size = [], 0
        for end in ends:
            if size + sizes[end - 1] - (sizes[done - 1] if done else 0) >= SHARD_BYTES:
                yield look(pd.concat([*waiting, pdf.iloc[done:end]]))
                waiting, size, done = [], 0, end
        if done < len(pdf):
            waiting.append(pdf.iloc[done:])
            size += sizes[-1] - (sizes[done - 1] if done else 0)
    if waiting:
        yield look(pd.concat(waiting))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    One row per document: the id column, n_bytes, spans (begin and end of each
    removed run of bytes) and kept, the remaining bytes.  Strings are judged on the
    texts as they come in, so all copies go.  A null text is empty.  Repeated rows
    are copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), text.alias("text"))
    fields = f"id {docs.schema[id_col].dataType.simpleString()}, hash long"

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [anchors(np.frombuffer(t.encode(), np.uint8), length) for t in pdf["text"]]
            yield pd.DataFrame({"id": pdf["id"], "hash": pdf["hash"], "begins": [b for b, _, _ in found],
                                "anchors": [a for _, a, _ in found], "moved": [m for _, _, m in found]})

    flat = texts.where(F.octet_length("text") >= length).select("key.id", "key.hash", "text")
    marked = checkpointed(flat.mapInPandas(mark, f"{fields}, begins array<int>, anchors array<long>, moved array<boolean>"))
    # Strings from one begin up to the next share an anchor; -1 stands for the end of the text.
    stretch = F.transform("anchors", lambda a, i: F.struct(a.alias("anchor"), F.get("begins", i).alias("begin"),
                                                           F.coalesce(F.get("begins", i + 1), F.lit(-1)).alias("next"),
                                                           F.get("moved", i).alias("moved")))
    places = marked.select(F.struct("id", "hash").alias("key"), F.explode(stretch).alias("at")).select("key", "at.*")
    repeated = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("moved").alias("moved")).where("n > 1 or moved").select("anchor")
    wanted = places.join(repeated, "anchor").groupBy("key").agg(F.collect_set(F.struct("anchor", "begin", "next")).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for i, h, t, places in zip(pdf["id"], pdf["hash"], pdf["text"], pdf["wanted"]):
                data = t.encode()
                rows += [(p["anchor"], i, h, p["begin"], data[p["begin"]:p["next"] + length - 1 if p["next"] >= 0 else None])
                         for p in places]
            yield pd.DataFrame(rows, columns=["anchor", "id", "hash", "begin", "stretch"])

    stretches = texts.join(wanted, "key").select("key.id", "key.hash", "text", "wanted").mapInPandas(
        cut, f"anchor long, {fields}, begin int, stretch binary")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keyed = (pdf.assign(key=list(zip(pdf.pop("id"), pdf.pop("hash")))) for pdf in batches)
        for found in _find_repeats(keyed, length):
            keys = found.pop("key")
            yield pd.DataFrame({"id": [k[0] for k in keys], "hash": [k[1] for k in keys],
                                "begin": found["begin"].to_numpy(), "end": found["end"].to_numpy()})

    covered = (stretches.repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(find, f"{fields}, begin int, end int")
               .groupBy(F.struct("id", "hash").alias("key")).agg(F.collect_list(F.struct("begin", "end")).alias("covered")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for i, t, covered in zip(pdf["id"], pdf["text"], pdf["covered"]):
                data, spans = t.encode(), []
                for begin, end in sorted((c["begin"], c["end"]) for c in (covered if covered is not None else ())):
                    if spans and begin <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([begin, end])
                edges = [0, *[edge for span in spans for edge in span], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((i, len(data), [{"begin": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "spans", "kept"])

    return texts.join(covered, "key", "left").select("key.id", "text", "covered").mapInPandas(
        remove, f"{fields.split(',')[0]}, n_bytes long, spans array<struct<begin:int,end:int>>, kept binary"
    ).withColumnRenamed("id", id_col)
