"""Pack tokenised documents into training sequences of a fixed length.

Documents become runs of token ids, only runs longer than a sequence are cut,
and the pieces are put together by minimum bin slack: the longest waiting piece
opens a sequence, a subset-sum table held as the bits of one integer finds the
waiting lengths that fill the rest best, and that combination leaves the pool.

The pool is a count per length.  A combination is taken as often as its lengths
allow, as nothing fuller can appear while pieces only leave.  Pieces are dealt to
pools by a hash, so pools are even, run in parallel and come out the same when a
task is repeated; each pool wastes about one sequence at most.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.memory import Recent

#: Documents to a pool: a pool takes a few MB and wastes about one sequence.
DOCS_PER_POOL = 3000
#: Words that a worker remembers at most; the longest word remembered.
WORDS_KEPT, WORD_CHARS = 250_000, 64

PIECES = "{key}, piece int, start long, length long, ids_crc32 long"


def _tokenizer(definition: bytes):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True  # a text that spells a special token is text
    return tokenizer


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, each distinct word encoded once.

    The tokenizer lowers case, drops white space and never joins what stands on
    both sides of it, so a text's ids are those of its words in turn.  It also
    parts letters from signs.  So "Word," costs a look at "word" and at ",".
    """

    def __init__(self, definition: bytes):
        self.tokenizer = _tokenizer(definition)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[ends] = True
        self.words = Recent(WORDS_KEPT)  # as they stand in texts
        self.letters = Recent(WORDS_KEPT)  # lower-case runs of Latin letters

    def learn_letters(self, new: list[str]) -> None:
        """Encode runs of letters; each ends with the only token of its kind, one for the end of a word."""
        for at in range(0, len(new), 1000):
            part = new[at:at + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            stops = 4 * (np.flatnonzero(self.is_end[ids]) + 1)
            data = ids.tobytes()
            self.letters.update(zip(part, map(data.__getitem__, map(slice, [0, *stops[:-1].tolist()], stops.tolist()))))

    def learn(self, new: list[str]) -> None:
        parted, rest = {}, []
        for word in new:
            run, sign = (word, "") if word[-1:].isalpha() else (word[:-1], word[-1:])
            if run.isalpha() and not sign.isspace() and not sign.isalnum() and max(word) < "\u0100" and len(run) <= WORD_CHARS:
                parted[word] = run.lower(), sign
            else:
                rest.append(word)
        rest += self.words.unknown({sign for _, sign in parted.values()}.difference(rest))
        for word, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.words[word] = np.array(e.ids, "<u4").tobytes()
        self.learn_letters(self.letters.unknown({run for run, _ in parted.values()}))
        for word, (run, sign) in parted.items():
            self.words[word] = self.letters[run] + self.words[sign] if sign else self.letters[run]

    def encode(self, texts: list[str], at_once: int = 500) -> Iterator[bytes]:
        for at in range(0, len(texts), at_once):
            self.words.make_room()
            self.letters.make_room()
            split = [text.replace("\n", " ").split(" ") for text in texts[at:at + at_once]]
            new = self.words.unknown(set().union(*split))
            self.learn(new)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))
            for word in new:
                if len(word) > WORD_CHARS:
                    del self.words[word]


@lru_cache(maxsize=1)
def word_encoder(definition: bytes) -> WordEncoder:
    """The worker's encoder, which later tasks go on using."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut every ``size`` ids.

    A null or empty text is ``end_id`` alone.  One row per piece: the id column,
    piece (from 0), start (ids before it), length, ids_crc32 (of the ids as
    unsigned little-endian 32-bit numbers) and, if asked for, the ids.
    """
    with open(tokenizer_file, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: a few MB
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(definition.value)
        for pdf in batches:
            rows = []
            for key, ids in zip(pdf["key"], encoder.encode(pdf["text"].tolist())):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((key, n, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<u4").astype("i4")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = PIECES.format(key=f"key {kind}") + ", ids array<int>" * with_ids
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema).withColumnRenamed("key", id_col)


def fullest(pool: dict[int, int], size: int) -> list[int]:
    """The lengths that fill one sequence best, the longest waiting one among them.

    ``pool`` counts the waiting pieces of each length, longest first.  Bit n of
    ``reach`` says that the lengths looked at so far can add up to n.
    """
    first = next(iter(pool))
    room = size - first
    reach, full, tried = 1, (1 << room + 1) - 1, []
    for length, count in pool.items():
        for _ in range(min(count - (length == first), room // length)):
            wider = (reach | reach << length) & full
            if wider == reach:
                break
            tried.append((length, reach))
            reach = wider
        if reach >> room:
            break
    chosen, total = [first], reach.bit_length() - 1
    for length, before in reversed(tried):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def fill_sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the number of its sequence (from 0) and its place there."""
    order = np.argsort(-lengths, kind="stable")
    values, starts, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    pool = {int(-v): int(c) for v, c in zip(values, counts)}
    waiting = {int(-v): int(s) for v, s in zip(values, starts)}
    sequence, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    done = 0
    while pool:
        chosen = fullest(pool, size)
        uses = {v: chosen.count(v) for v in chosen}
        times = min(pool[v] // n for v, n in uses.items())
        at = 0
        for v in chosen:
            rows = order[waiting[v]:waiting[v] + times]
            sequence[rows], offset[rows] = np.arange(done, done + times), at
            waiting[v] += times
            at += v
        done += times
        for v, n in uses.items():
            pool[v] -= n * times
            if not pool[v]:
                del pool[v]
    return sequence, offset


def pack(pieces: DataFrame, pools: int, dealt_by: list[str], size: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, by their column ``length`` (1 to ``size``).

    ``dealt_by`` names columns that identify a piece; their hash gives its pool.
    Columns of ``pieces`` named sequence_id, offset or _pool are replaced.
    """
    kept = pieces.drop("sequence_id", "offset", "_pool")
    pool: Column = F.pmod(F.xxhash64(*dealt_by), F.lit(pools))

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(dealt_by, kind="stable")  # rows arrive in any order
        sequence, offset = fill_sequences(pdf["length"].to_numpy(), size)
        return pdf.assign(sequence_id=(pdf["_pool"].to_numpy() << 32) + sequence, offset=offset).drop(columns="_pool")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return (kept.withColumn("_pool", pool).groupBy("_pool")
            .applyInPandas(fill, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack a table of documents; one row per piece.

    Every piece's place is (sequence_id, offset), and a sequence's pieces follow
    each other without gaps from 0.  An empty table gives an empty result, and
    repeated rows are packed as often as they appear.
    """
    pools = max(1, -(-docs.count() // DOCS_PER_POOL))
    pieces = token_pieces(docs, tokenizer_file, size, end_id, id_col, text_col, with_ids)
    return pack(pieces, pools, [id_col, "piece"], size)
