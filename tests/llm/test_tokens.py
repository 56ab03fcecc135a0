"""Token ids against the public libraries, and packed sequences against their definition."""

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm import bpe, packing

ALPHABET = ["a", "b", " ", "  ", "\n", "\t", "é", "ß", "中", "😀", "'s", "'ll", "'", "1", "½", " ", "\xa0", "\x1c", "\x85", "the",
            "ing", ",", ".", "AAAA", "----", "́", "<|endoftext|>", "Σ", "İ", "Z"]


def texts():
    choose = random.Random(5)
    mixed = ["".join(choose.choices(ALPHABET, k=choose.randrange(40))) for _ in range(4000)]
    return [*mixed, " " * 3000, "ab" * 2000, "-" * 2500, "".join(choose.choices("abcdefgh", k=9000))]


def test_byte_pair_ids_equal_the_library_and_decode_to_the_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    own, library = bpe.BytePairCodec(ranks), tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in texts():
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_word_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, "rb") as f:
        own = packing.WordEncoder(f.read())
    for ids, e in zip(own.encode(texts()), library.encode_batch(texts(), add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == e.ids


def test_the_fullest_combination_is_found():
    choose = random.Random(6)
    for _ in range(200):
        lengths = sorted(choose.choices(range(1, 40), k=9), reverse=True)
        sums = {0}
        for n in lengths[1:]:
            sums |= {s + n for s in sums}
        best = lengths[0] + max(s for s in sums if s + lengths[0] <= 40)
        chosen = packing.fullest({n: lengths.count(n) for n in lengths}, 40)
        assert sum(chosen) == best and all(chosen.count(n) <= lengths.count(n) for n in chosen)


def test_sequences_have_no_gaps_and_waste_little(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    p = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).toPandas()
    p = p.sort_values(["sequence_id", "offset"])
    ends = p["offset"] + p["length"]
    same = p["sequence_id"].eq(p["sequence_id"].shift())
    assert (p["offset"] == ends.shift().where(same, 0)).all() and ends.max() <= 2048
    assert p["sequence_id"].nunique() <= 1.01 * p["length"].sum() / 2048 + 1
