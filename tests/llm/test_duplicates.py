"""Near copies and repeated passages against brute force."""

import random

import numpy as np
import xxhash

from riskloom.llm import order_minhash, repeated_text, simhash
from riskloom.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_arrays_and_common_prefixes():
    choose = random.Random(3)
    for trial in range(150):
        data = bytes(choose.choices(b"aab\0" if trial % 2 else b"ab", k=choose.randint(1, 100)))
        if trial % 3 == 0:
            data = (data[:7] * 20)[:100]
        depth, array = choose.choice([5, 16, 30]), np.frombuffer(data, np.uint8)
        order = suffix_array(array, depth)
        starts = [data[i:i + depth] for i in order]
        assert starts == sorted(starts) and sorted(order) == list(range(len(data)))
        for a, b, shared in zip(starts, starts[1:], common_prefixes(array, order, depth)[1:]):
            assert shared == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def covered(texts, length):
    """By definition: which bytes lie in a string that starts at two places."""
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    for t in texts:
        marks = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                marks[i:i + length] = True
        yield marks


def test_repeated_bytes_equal_brute_force(spark, monkeypatch):
    choose = random.Random(4)
    passage = "".join(choose.choices("abcdé ", k=300))
    texts = ["".join(choose.choices("abcdé ", k=choose.randrange(400))) for _ in range(60)]
    texts = [t[:50] + passage[choose.randrange(150):choose.randrange(150, 300)] + t[50:] for t in texts] + ["ab" * 150, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs, length=100).collect()}
    for i, marks in enumerate(covered([t.encode() for t in texts], 100)):
        data = np.frombuffer(texts[i].encode(), np.uint8)
        assert found[i]["kept"] == data[~marks].tobytes() and found[i]["n_bytes"] == len(data)


def test_a_pattern_repeated_over_and_over_is_one_stretch(spark):
    for pattern in (b"a", b"<td></td>"):
        begins, found, moved = repeated_text.anchors(np.frombuffer(pattern * 100_000, np.uint8), 400)
        assert len(begins) == len(found) == 1 and moved.all()
    texts = ["x" * 150 + "start" + "ab" * 90, "ab" * 70 + "end", "c" * 99, "c" * 100, "d" * 101, "-" * 5000 + "tail"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs, length=100).collect()}
    for i, gone in enumerate(covered(texts, 100)):
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(texts[i].encode(), gone) if not g)


def test_an_anchor_too_common_for_one_suffix_array(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 500)
    choose = random.Random(8)
    core = bytes(choose.choices(b"abc", k=90))
    stretches = list({bytes(choose.choices(b"ab", k=12)) + core + bytes(choose.choices(b"ab", k=12)) for _ in range(60)})
    got = repeated_text.repeated_starts(stretches, [1] * len(stretches), 100)
    counts = {}
    for s in stretches:
        for i in range(len(s) - 99):
            counts[s[i:i + 100]] = counts.get(s[i:i + 100], 0) + 1
    assert [g.tolist() for g in got] == [[counts[s[i:i + 100]] > 1 for i in range(len(s) - 99)] for s in stretches]


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 5)  # so that crowded lists are used as well
    choose = random.Random(9)
    base = [choose.choices("abcdefghijklmnopqrst", k=200) for _ in range(20)]
    texts = []
    for i in range(300):
        words = list(base[i % 20 if i % 2 else 0])
        for _ in range(choose.randrange(4)):
            words[choose.randrange(200)] = "new"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(simhash.near_duplicates(docs).collect())
    bits = [int(r["fingerprint"], 16) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [r["component_id"] for r in rows] == group


def test_fingerprint_by_definition():
    words = [b"to", b"be", b"or", b"not", b"to", b"be", b"or"]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(5)]
    assert simhash.simhash(words) == sum((sum(h >> b & 1 for h in hashes) > 2.5) << b for b in range(64))


def test_order_fingerprints_know_equal_edited_and_reordered_texts(spark):
    words = [f"w{i * i % 1013}" for i in range(600)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:300] + ["new"] + words[300:]), " ".join(words[300:] + words[:300]),
             " ".join(f"other{i}" for i in range(600))]
    from pyspark.sql import functions as F
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("s", order_minhash.signature(F.col("text")))
    first = df.where("id = 0").select(F.col("s").alias("first"))
    near = [r[1] for r in sorted(df.crossJoin(first).select("id", order_minhash.likeness(F.col("s"), F.col("first"))).collect())]
    assert near[0] == near[1] == 1.0 and near[2] > 0.9 > near[3] > near[4] and near[4] < 0.05
