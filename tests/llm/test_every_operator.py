"""Every operator gives each odd row its result, and nothing for an empty table."""

import os

import pytest

from riskloom.llm import (bpe, credentials, jaccard_join, order_minhash, packing, quality_classifier, quality_rules, repeated_text, sharding,
                          simhash, toxicity)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "packing": lambda d: packing.pack_documents(d, file("word_bpe_49k.json")).where("piece = 0"),
    "byte pairs": lambda d: bpe.encode_documents(d, file("byte_bpe_50k.tiktoken")),
    "fingerprints": order_minhash.edited_fingerprints,
    "quality rules": quality_rules.apply_quality_rules,
    "toxicity": lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")),
    "near duplicates": simhash.near_duplicates,
    "quality": lambda d: quality_classifier.score_quality(d, d.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")),
    "repeated text": repeated_text.remove_repeats,
    "shards": lambda d: sharding.byte_shards(d, 4),
    "secrets": credentials.find_secrets,
    "shared runs": jaccard_join.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(name, odd_docs, no_docs):
    rows = OPERATORS[name](odd_docs).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(12), 5])
    assert OPERATORS[name](no_docs).collect() == []
