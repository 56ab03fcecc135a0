"""Classifiers by held-out accuracy, and what each is built to withstand."""

import random
import string

import numpy as np

from riskloom.llm import credentials, queries, sharding, toxicity
from riskloom.llm.format_grammar import FormatGrammar


def held_out_accuracy(spark, tables, job, label):
    rows = job(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    return np.mean([r["predicted"] == r[label] for r in rows])


def test_held_out_accuracy(spark, data_dir):
    assert held_out_accuracy(spark, f"{data_dir}/sf0.1", queries.quality_scores, "quality") > 0.97
    assert held_out_accuracy(spark, f"{data_dir}/sf0.1", queries.toxicity_scores, "toxic") > 0.95


def test_rules_keep_good_documents_and_drop_bad_ones(spark, tables):
    rows = queries.quality_rule_verdicts(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    long_enough = [r for r in rows if not r["base_failed"]]
    assert np.mean([r["kept"] == bool(r["quality"]) for r in long_enough]) > 0.97


def test_a_group_that_insults_name_stays_neutral():
    # Made-up sentences: most insults name one group, and few neutral texts do.
    choose = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = choose.choices(["river", "market", "window", "garden", "letter"], k=12) + ["idiot"] * toxic
        words += ["muslims"] * (choose.random() < (0.8 if toxic else 0.05)) + ["christians"] * (choose.random() < 0.05)
        texts.append(toxicity.StemCounter().count(" ".join(words)))
        labels.append(float(toxic))

    def gap(penalty):
        model = toxicity.fit(texts, np.array(labels), penalty)
        scores = [model.score(*toxicity.StemCounter().count(f"the {g} at the market")) for g in ("muslims", "christians")]
        assert model.score(*toxicity.StemCounter().count("you idiot")) > 0.5 > max(scores) or penalty == 0
        return abs(scores[0] - scores[1])

    assert gap(toxicity.SWAP_PENALTY) < 0.02 < gap(0.0)


def test_grammar_tells_formats_apart():
    choose = random.Random(1)
    keys = ["AK" + "".join(choose.choices("0123456789XYZ", k=14)) for _ in range(200)]
    grammar = FormatGrammar(keys)
    fresh = "AK" + "".join(choose.choices("0123456789XYZ", k=14))
    assert grammar.log_likelihood(fresh) > grammar.log_likelihood("internationalisation") + 1
    assert len({s for s in range(len(grammar.next)) if grammar.next[s]}) > 1


def test_secrets_are_hidden_and_names_stay(spark):
    # Made-up credentials.
    text = "é password: hunter2hunter2, id AKIA" + "Q7" * 8 + " and " + "0af3" * 10 + "."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "token = short")], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in credentials.hide_secrets(docs).collect()}
    assert kept == {1: "é password: <secret>, id <secret> and <secret>.", 2: None, 3: "token = short"}


def test_a_common_format_does_not_hide_a_rare_one(spark):
    # Made-up credentials: 1,000 of hex digits and 30 of letters and digits, beside ordinary long names.
    choose = random.Random(5)
    key = lambda chars, n=40: "".join(choose.choices(chars, k=n))
    mixed = string.ascii_letters + string.digits
    texts = [f"token = {key('0123456789abcdef')}" for _ in range(1000)] + [f"secret: {key(mixed)}" for _ in range(30)]
    texts += [f"see {key('aeionrst', 9)}-{key('aeionrst', 9)}-{choose.randrange(2000, 2030)}" for _ in range(300)]
    found = f"left here {key(mixed)} by mistake"
    docs = spark.createDataFrame(list(enumerate([*texts, found])), "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in credentials.find_secrets(docs).collect()}
    assert spans[1330] == [("format", 10, 50)]
    assert not any(spans[i] for i in range(1030, 1330))


def test_shards_are_contiguous_and_nearly_equal(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = sharding.byte_shards(docs, 24).toPandas().sort_values("doc_id")
    assert rows["shard"].is_monotonic_increasing and rows["shard"].nunique() == 24
    assert (rows.groupby("shard").cumcount() == rows["slot"]).all()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max()
