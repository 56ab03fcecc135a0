"""Byte-level BPE: texts to token ids and back, exact and in linear time.

A sequence of tokens is the encoding of its bytes exactly if each two neighbours
are the encoding of their own joined bytes.  So no merges are replayed over a
text.  From each position the longest token is tried first, then its shorter
prefixes; a token stays if it agrees with the one before it, and a position from
which nothing goes on is never tried again.  Whether two tokens agree is worked
out once, by merging their few bytes, and remembered.

Tokens are found by an Aho-Corasick automaton over strings, in which each byte is
the character with its number.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache
from itertools import chain
from typing import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.memory import Recent

#: What the published rank files of this kind were made for: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What \s of the split pattern matches in a text.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words and pairs of tokens that a worker remembers at most; the longest word remembered.
WORDS_KEPT, PAIRS_KEPT, WORD_CHARS = 200_000, 250_000, 64


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class BytePairCodec:
    """Encodes and decodes with the given ranks; the rank of a token is its id."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(split).findall
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.shorter: dict[str, str | None] = {}
        self.agreeing = Recent(PAIRS_KEPT)
        self.matched = Recent(WORDS_KEPT)  # ids by match of the split pattern
        self.spaced = Recent(WORDS_KEPT)  # ids of a space and what follows up to the next one

    def merged(self, text: str) -> list[str]:
        """The encoding by definition: the lowest-ranked neighbours are joined until none can be."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def agree(self, left: str, right: str) -> bool:
        pair = (left, right)
        try:
            return self.agreeing[pair]
        except KeyError:
            self.agreeing[pair] = found = self.merged(left + right) == [left, right]
            return found

    def next_shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            ends = range(len(token) - 1, 0, -1)
            self.shorter[token] = next((token[:n] for n in ends if token[:n] in self.ranks), None)
        return self.shorter[token]

    def longest(self, text: str, at: int) -> str:
        """The longest token at a place; there is one, as each byte is a token."""
        return next(self.automaton.iter_long(text, at))[1]

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Ids of one match of the split pattern; a match that is a token is that token."""
        text = word.decode("latin-1")
        if text in self.ranks:
            return (self.ranks[text],)
        path: list[str] = []
        dead, at, token = set(), 0, self.longest(text, 0)
        while at < len(text):
            if token is None:  # nothing goes on from here: shorten the token that led here
                dead.add(at)
                token = path.pop()
                at -= len(token)
            elif at + len(token) not in dead and (not path or self.agree(path[-1], token)):
                path.append(token)
                at += len(token)
                token = self.longest(text, at) if at < len(text) else None
                continue
            token = self.next_shorter(token)
        return tuple([self.ranks[t] for t in path])

    def encode_matches(self, text: str) -> tuple[int, ...]:
        """Ids of a text, match by match."""
        ids: list[int] = []
        for word in self.matches(text):
            try:
                ids += self.matched[word]
            except KeyError:
                found = self.encode_word(word.encode())
                if len(word) <= WORD_CHARS:
                    self.matched[word] = found
                ids += found
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text.

        No match of the split pattern goes on over a space that a visible
        character follows.  Where all spaces are such, the parts between them are
        encoded one by one, each distinct part once.
        """
        for memory in (self.agreeing, self.matched, self.spaced):
            memory.make_room()
        if text[-1:] == " " or any(" " + white in text for white in WHITE):
            return list(self.encode_matches(text))
        first, *parts = text.split(" ")
        spaced = self.spaced
        new = spaced.unknown(set(parts))
        for part in new:
            spaced[part] = self.encode_matches(" " + part)
        ids = list(chain(self.encode_matches(first), chain.from_iterable(map(spaced.__getitem__, parts))))
        for part in new:
            if len(part) > WORD_CHARS:
                del spaced[part]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(content: bytes, split: str = SPLIT) -> BytePairCodec:
    return BytePairCodec(read_ranks(content), split)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True, split: str = SPLIT) -> DataFrame:
    """Encode each text and decode the ids again.

    One row per document: the id column, n_tokens, ids_sha256 (of the decimal ids
    joined by one space), decoded_sha256 (of the decoded bytes) and, unless left
    out, the ids.  A null text counts as empty: no ids, hashes of nothing.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: about 1 MB

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(ranks.value, split)
        numbers = {i: str(i) for i in bpe.bytes_of}
        for pdf in batches:
            rows = []
            for key, text in zip(pdf["key"], pdf["text"]):
                ids = bpe.encode(text)
                listed = " ".join(map(numbers.__getitem__, ids)).encode()
                rows.append((key, len(ids), hashlib.sha256(listed).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest(), *([ids] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["key", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(encode, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                             + ", ids array<int>" * with_ids).withColumnRenamed("key", id_col)
