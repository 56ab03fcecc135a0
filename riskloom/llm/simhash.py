"""SimHash near-duplicates through an inverted index of byte positions.

A text's fingerprint holds, for each of 64 bits, the majority among the hashes of
its three-word shingles.  Fingerprints at most three bits apart differ in at most
three of their eight bytes, so they share five at least.

The index lists fingerprints under the values of three byte positions.  Eight
triples are enough: of five shared positions, three lie in the first or in the last
four, and all triples within these fours are used.  Pairs that meet in a list have
their equal bytes counted, go on if these are five or more, and are verified by
their bits.  A list tells only which fingerprints hang together, so a large family
of near copies gives a link per member, not one per pair.

Equal fingerprints count as one from the start.
"""

from __future__ import annotations

from itertools import combinations
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.session import checkpointed

TRIPLES = [t for four in (range(4), range(4, 8)) for t in combinations(four, 3)]
#: A list longer than this is listed again under two more positions each.
CROWDED = 5000


def simhash(words: list[bytes], shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text's words; 0 without words."""
    if not words:
        return 0
    runs = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, seed) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The id column and ``bits``, the fingerprint as a signed 64-bit number; a null text has no words."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # On bytes, lower() and split() know ASCII letters and white space only.
            bits = [simhash(text.encode().lower().split(), shingle) for text in pdf["text"]]
            yield pd.DataFrame({"key": pdf["key"], "bits": np.array(bits, "u8").view("i8")})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(sign, f"key {kind}, bits long").withColumnRenamed("key", id_col)


def posting_key(bits: Column, positions: tuple[int, ...]) -> Column:
    """The bytes at some positions, in place, with which positions they are."""
    mask = sum(0xFF << 8 * p for p in positions)
    signed = mask - (1 << 64) if mask >> 63 else mask
    return F.struct(F.lit(sum(1 << p for p in positions)).alias("positions"), bits.bitwiseAND(F.lit(signed)).alias("bytes"))


def stars(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each member of a list that hangs together with a smaller one, and the smallest such."""
    members = np.sort(members)
    data = members.view(np.uint8).reshape(-1, 8)
    root = np.arange(len(members))
    for i in range(len(members) - 1):
        shared = (data[i + 1:] == data[i]).sum(axis=1)
        near = i + 1 + np.flatnonzero(shared >= 8 - distance)
        near = near[np.bitwise_count(members[near].view("u8") ^ members[i].view("u8")) <= distance]
        roots = np.unique(root[np.append(near, i)])
        if len(roots) > 1:
            root[np.isin(root, roots[1:])] = roots[0]
    found = np.flatnonzero(root != np.arange(len(members)))
    return members[found], members[root[found]]


def near_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` (bits) at most ``distance`` (up to 3) bits apart."""
    postings = distinct.select("bits", F.explode(F.array(*[posting_key(F.col("bits"), t) for t in TRIPLES])).alias("key"))
    sizes = postings.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = checkpointed(postings.join(sizes, "key"))
    # Five shared positions: under a crowded triple, two of the other five are shared as well.
    finer = F.lit(None)
    for triple in TRIPLES:
        more = [posting_key(F.col("bits"), triple + two) for two in combinations([p for p in range(8) if p not in triple], 2)]
        finer = F.when(F.col("key.positions") == sum(1 << p for p in triple), F.array(*more)).otherwise(finer)
    lists = shared.where(f"size <= {CROWDED}").select("key", "bits").unionByName(
        shared.where(f"size > {CROWDED}").select(F.explode(finer).alias("key"), "bits").distinct())
    gathered = lists.groupBy("key").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [stars(np.asarray(members, "i8"), distance) for members in pdf["members"]]
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found] or [np.empty(0, "i8")]),
                                "b": np.concatenate([b for _, b in found] or [np.empty(0, "i8")])})

    return gathered.select("members").mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per document: the id column, fingerprint (hexadecimal) and component_id.

    ``component_id`` is the smallest id that links of at most ``distance`` bits
    lead to, the document's own included.  Texts without words share the
    fingerprint zero and are linked like others.  Repeated rows stay.
    """
    signed = checkpointed(fingerprints(docs, id_col, text_col, shingle).withColumnRenamed(id_col, "_id"))
    distinct = checkpointed(signed.groupBy("bits").agg(F.min("_id").alias("least")))
    roots = components(near_links(distinct, distance))
    # A class is named by its smallest document, not by its smallest fingerprint.
    named = distinct.join(roots, distinct.bits == roots.node, "left").select(
        distinct.bits, "least", F.coalesce("root", "bits").alias("root"))
    classes = named.groupBy("root").agg(F.min("least").alias("component_id"))
    by_bits = named.join(classes, "root").select(F.col("bits").alias("_bits"), "component_id")
    return signed.join(by_bits, signed.bits == by_bits["_bits"]).select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
