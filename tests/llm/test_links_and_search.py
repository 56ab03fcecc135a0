"""Links by shared runs and ranked search against definitions in plain Python."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import components, jaccard_join, lexical_search


def linked_groups(texts, percent):
    """By definition: sizes of the sets of runs, and the smallest document that links lead to."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("layers", [[(1, 250, 1.0), (200, None, 0.3)], [(1, 60, 1.0), (48, None, 0.3)]])
def test_linked_documents_equal_all_pairs(spark, monkeypatch, layers):
    monkeypatch.setattr(jaccard_join, "LAYERS", layers)  # the second: most sets are long ones
    choose = random.Random(5)
    common = [f"licence{i}" for i in range(30)]
    bases = [[f"w{choose.randrange(4000)}" for _ in range(choose.choice([6, 30, 80, 260]))] for _ in range(12)]
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É a", "é a"]
    for i in range(260):
        words = list(bases[i % 12 if i % 3 else 0])
        for _ in range(choose.randrange(4)):
            words[choose.randrange(len(words))] = f"new{choose.randrange(3)}"
        texts.append(" ".join(common * (i % 4 == 0) + words + [f"end{i}"] * (i % 5 == 0)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == linked_groups(texts, 80)


def test_runs_of_a_range_are_counted_in_little_memory():
    choose = np.random.default_rng(3)
    pieces = [np.unique(choose.integers(0, 10**7, 100)) for _ in range(20_000)]
    pieces.append(pieces[0])
    keys = [i.to_bytes(16) for i in range(20_000)] + [(0).to_bytes(16)]  # the first piece was sent twice
    rows = {"where": [3], "layer": [0], "key": keys, "size": [100], "counted": [100]}
    lists = pa.array(pieces, pa.list_(pa.int64()))
    table = pa.table({name: pa.array(v * (len(keys) // len(v))) for name, v in rows.items()} | {"runs": lists})
    table = pa.Table.from_batches(table.to_batches(max_chunksize=1000))
    count = jaccard_join._held_by_several(np.empty(0, np.int64))
    tracemalloc.start()
    found = count(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * 8 * sum(map(len, pieces))
    times = Counter(np.concatenate(pieces[:-1]).tolist())
    assert found["several"].to_pylist() == [sum(times[r] > 1 for r in p.tolist()) for p in pieces[:-1]]
    assert found["shared"][7].as_py() == [{"held": times[r], "run": r} for r in pieces[7].tolist() if times[r] > 1]


def test_near_copies_are_compared_about_once_each(spark, monkeypatch):
    choose = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(150):
        copy = list(words)
        for at in choose.sample(range(200), 2):
            copy[at] = f"new{choose.randrange(3)}"
        texts.append(" ".join(copy))
    compared = []

    def compare(pairs, sets, percent, compare=jaccard_join.compare):
        compared.append(pairs.count())
        return compare(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "compare", compare)
    rows = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == linked_groups(texts, 80)
    assert sum(compared) < 2 * len(texts), compared


def test_components_use_as_many_tasks_as_links_need(spark, monkeypatch):
    links = spark.range(300).selectExpr("id % 100 + 1000 * (id % 3) as a", "(id + 3) % 100 + 1000 * (id % 3) as b")
    graph = {}
    for a, b in links.collect():
        low, high = sorted((graph.setdefault(a, a), graph.setdefault(b, b)))
        graph = {n: low if g == high else g for n, g in graph.items()}
    for size in (10_000, 100):
        monkeypatch.setattr(components, "LINKS_PER_TASK", size)
        found = components.components(links)
        assert found.rdd.getNumPartitions() <= 1 + 300 // size
        assert dict(map(tuple, found.collect())) == {n: g for n, g in graph.items() if n != g}


def test_a_word_keeps_its_checksum_wherever_it_stands():
    words = [f"w{i % 50}é" for i in range(400)]
    runs = jaccard_join.run_set(" ".join(words))
    assert len(runs) == 50 and np.array_equal(runs, jaccard_join.run_set("\n\n " + "  ".join(words * 200).upper().replace("É", "é")))
    assert len(jaccard_join.run_set("a b c")) == 1 and not len(jaccard_join.run_set(" \t"))


def test_bitmaps_never_hide_what_two_sets_share():
    choose = np.random.default_rng(2)
    for _ in range(200):
        a, b = (np.unique(choose.integers(-50, 2000, choose.integers(1, 900))) for _ in range(2))
        apart = int(np.bitwise_count((jaccard_join.bitmap(a) ^ jaccard_join.bitmap(b)).view("u8")).sum())
        assert len(np.intersect1d(a, b)) <= (len(a) + len(b) - apart) / 2


def ranked(texts, query, k):
    """By definition: the documents with the highest scores, equal ones by number."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    length = sum(b.total() for b in bags.values())
    found = []
    for i, bag in bags.items():
        score = 0
        for t in set(terms(query)) & bag.keys():
            weight = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * sum(t in b for b in bags.values()) + 1)))
            score += weight * (10**9 * bag[t] // (1000 * bag[t] + 8 * (10 + 90 * bag.total() * len(bags) // length)))
        found += [(-score, i)] if score else []
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k])]


def test_search_equals_scores_of_all_documents(spark):
    choose = random.Random(6)
    vocabulary = [f"t{int(choose.paretovariate(0.6))}" for _ in range(900)] + ["É", "Ab-c", "x_1"]
    texts = [" ".join(choose.choices(vocabulary, k=choose.randrange(1, 60))) for _ in range(500)] + [None, "", "--", "T1 t1", "t1 T1"]
    queries = [" ".join(choose.choices(vocabulary, k=n)) for n in (1, 3, 10, 40)] + ["nowhere", "", None, "t1 t1"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score long")
    items = spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(queries)], "item_id string, text string")
    rows = lexical_search.search(docs, items.unionByName(items), k=7).collect()
    found = {f"q{i}": sorted(tuple(r)[1:] for r in rows if r["item_id"] == f"q{i}") for i in range(len(queries))}
    assert found == {f"q{i}": ranked(texts, q, 7) for i, q in enumerate(queries)}
    assert lexical_search.search(docs, items.limit(0)).collect() == lexical_search.search(docs.limit(0), items).collect() == []


def test_queries_are_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 5)
    docs = spark.createDataFrame([(None, "red apple"), (2, "green apple"), (2, "green apple")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "green"), (2, "apple red"), (3, "apple")], "item_id int, text string")
    rows = sorted((r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.search(docs, items).collect())
    assert rows == [(1, 1, 2), (1, 2, 2), (2, 1, None), (2, 2, 2), (2, 3, 2), (3, 1, None), (3, 2, 2), (3, 3, 2)]


def test_highest_documents_of_long_lists():
    owner, word = np.tile(np.arange(5000), 2), np.repeat([0, 1], 5000)
    value = np.concatenate([np.arange(5000, 0, -1), np.arange(5000, 0, -1)])
    lists = lexical_search.Lists(owner, word, value, 5000)
    top, scores = lexical_search.best_documents(lists, [0, 1, 7], 3)
    assert top.tolist() == [0, 1, 2] and scores.tolist() == [10000, 9998, 9996]
