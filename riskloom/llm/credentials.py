"""Find credentials in texts: by known patterns, and by formats learned from what these found.

The patterns label credentials and leave other long strings.  A probabilistic
automaton is inferred from each format of credentials, so that a common one does not
hide a rare one, and one from the other strings.  Every long string outside the
patterns' finds is a credential too if the automaton of a format explains it clearly
better than that of the others, and as well as it explains the labelled ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.format_grammar import FormatGrammar

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
#: Strings that may be credentials: long, without white space, with letters and digits.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
LONG = 20
#: Examples that an automaton is inferred from at most, chosen by a hash.
MOST_EXAMPLES = 500
#: How much likelier, per character, a format must be among credentials than among other strings.
MARGIN = 0.5


def known_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself) for each match of the patterns, kind by kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if has_long(text):
        found += [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    return found


def has_long(text: str) -> bool:
    return max(map(len, text.split()), default=0) >= LONG


def other_candidates(text: str, found: list[tuple[str, int, int, int]]) -> list[tuple[int, int]]:
    """Long strings that touch no span found so far."""
    if not has_long(text):
        return []
    return [m.span() for m in _CANDIDATE.finditer(text) if all(m.end() <= a or m.start() >= b for _, a, b, _ in found)]


def format_of(kind: str, value: str) -> str:
    """The pattern that found a credential, and which characters it has: letters past f, capitals, digits, others."""
    has = [re.search(c, value) is not None for c in ("[g-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")]
    return kind + "".join(c for c, there in zip("gA0+", has) if there)


@dataclass
class SecretFormats:
    """An automaton for each format of credentials, with the least likelihood of labelled ones, and one of other strings."""

    secrets: list[tuple[FormatGrammar, float]]
    other: FormatGrammar | None

    def is_secret(self, text: str) -> bool:
        if not self.secrets:
            return False
        above = self.other.log_likelihood(text) + MARGIN if self.other else -np.inf
        return any((likelihood := secret.log_likelihood(text)) >= least and likelihood > above
                   for secret, least in self.secrets)

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        """Spans of all kinds, by start, then by the order of KINDS."""
        found = known_secrets(text)
        found += [("format", a, b, a) for a, b in other_candidates(text, found) if self.is_secret(text[a:b])]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def learn_formats(texts: DataFrame, most_examples: int = MOST_EXAMPLES) -> SecretFormats:
    """Infer the formats from all of ``texts`` (text).  Without credentials in it, no format is one."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                found = known_secrets(text)
                rows += [(format_of(kind, text[a:b]), text[a:b]) for kind, _, b, a in found]
                rows += [("", text[a:b]) for a, b in other_candidates(text, found)]
            yield pd.DataFrame(rows, columns=["format", "value"], dtype=object)

    examples = texts.select("text").mapInPandas(label, "format string, value string").distinct()
    by_hash = Window.partitionBy("format").orderBy(F.xxhash64("value"), "value")
    chosen = examples.withColumn("number", F.row_number().over(by_hash)).where(F.col("number") <= most_examples)
    sides: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        sides.setdefault(row["format"], []).append(row["value"])
    other = FormatGrammar(sides.pop("")) if "" in sides else None
    secrets = []
    for values in sides.values():
        grammar = FormatGrammar(values)
        secrets.append((grammar, float(np.quantile([grammar.log_likelihood(v) for v in values], 0.05))))
    return SecretFormats(secrets, other)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column and spans (kind, start, end, secret_start; in characters).

    A null text has no spans.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    formats = learn_formats(texts.where(F.col("text").isNotNull()))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            spans = [formats.spans(text) if text is not None else [] for text in pdf["text"]]
            named = [[dict(zip(("kind", "start", "end", "secret_start"), s)) for s in found] for found in spans]
            yield pd.DataFrame({"id": pdf["id"], "spans": named})

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInPandas(find, f"id {kind}, spans array<struct<kind:string,start:int,end:int,secret_start:int>>"
                             ).withColumnRenamed("id", id_col)


def hidden(text: str, spans: list[tuple[str, int, int, int]]) -> str:
    """A text with each secret replaced by <secret>; the names that secrets are assigned to stay."""
    parts, at = [], 0
    for _, _, end, start in sorted(spans, key=lambda s: s[3]):
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def hide_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in its texts replaced by <secret>; null texts stay null."""
    formats = learn_formats(docs.select(F.col(text_col).alias("text")).where("text is not null"))

    def hide(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text if text is None else hidden(text, formats.spans(text)))

    return docs.withColumn(text_col, F.pandas_udf(hide, "string")(text_col))
