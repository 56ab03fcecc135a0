"""Quality rules whose thresholds follow each language and source.

Each (language, source) gets mergeable quantile sketches of four measures of its
texts.  Sketches of small sources are merged into those of their language, and a
small language's into that of all.  A text is kept if every measure lies within
fences around what is usual there, so no cutoff has to suit German and
English, or prose and tables, at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_statistics import text_statistics
from riskloom.session import checkpointed

#: Texts that a group needs to set its own fences.
OWN_FENCES = 200
#: Fences stand this many spreads (upper quartile less lower quartile) outside the quartiles.
WIDTH = 4.0
#: SQL for each measure, and the least spread assumed, for groups in which most texts are alike.
MEASURES = {
    "mean_word_chars": ("try_divide(word_chars, n_words)", 0.5),
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.02),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.08),
    "dup_line_share": ("n_dup_lines / (n_lines + 1)", 0.12),
}


def fences(measured: DataFrame) -> DataFrame:
    """Per (lang, source) of the table: low_<m> and high_<m> of each measure m."""
    names = list(MEASURES)
    own = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names])
    own = checkpointed(own)

    def merged(by: list[str]) -> DataFrame:
        return own.groupBy(*by).agg(F.sum("n").alias("_n"), *[F.kll_merge_agg_double(m).alias(f"_{m}") for m in names])

    languages = merged(["lang"]).withColumnRenamed("lang", "_lang")
    joined = own.join(languages, own["lang"].eqNullSafe(languages["_lang"]))
    everything = merged([]).select(*[F.col(f"_{m}").alias(f"all_{m}") for m in names])
    joined = joined.crossJoin(everything)  # one row

    def sides(m: str, least: float) -> list[Column]:
        sketch = F.when(F.col("n") >= OWN_FENCES, F.col(m)).when(F.col("_n") >= OWN_FENCES, F.col(f"_{m}")).otherwise(F.col(f"all_{m}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        out = WIDTH * F.greatest(high - low, F.lit(least))
        return [(low - out).alias(f"low_{m}"), (high + out).alias(f"high_{m}")]

    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                         *[side for m, (_, least) in MEASURES.items() for side in sides(m, least)])


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        source_col: str = "source", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: the id column, the text's counts, base_failed and kept.

    ``base_failed`` holds for texts with fewer than ``min_words`` words or too many
    of them in repeated three-word windows.  These set no fences and are not kept.
    Null languages and sources are groups of their own; a null text has no words.
    """
    plain = docs.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                        F.col(text_col).alias("text"))
    counts = text_statistics(plain)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = checkpointed(counts.select("*", failed.alias("base_failed"), *[F.expr(m).alias(name) for name, (m, _) in MEASURES.items()]))
    around = fences(measured.where("not base_failed"))
    joined = measured.join(around, measured["lang"].eqNullSafe(around["_lang"])
                           & measured["source"].eqNullSafe(around["_source"]), "left")
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    return joined.select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
