"""Baskets of words from raw texts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

# Frequent words that tell nothing about a text.
STOP_WORDS = ["a", "and", "for", "i", "in", "is", "it", "my", "of", "that", "the", "they", "this", "to", "was", "we", "with", "you"]
# Runs of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def text_words(texts: DataFrame, id_column: str, text_column: str, stop_words: Collection[str] = STOP_WORDS) -> DataFrame:
    """``basket_id, item``: the distinct lower-case words of each text that are no ``stop_words``.

    Apostrophes are deleted first, so that "didn't" stays one word. A text that is NULL or has no such word
    gives no row. Texts that share an id are one basket. Only their words are shuffled; those of all other texts
    are made where the text is read.
    """
    plain = F.translate(F.lower(text_column), "'’", "")
    words = F.array_distinct(F.regexp_extract_all(plain, F.lit(WORD), 0))
    kept = F.array_except(words, F.array(*map(F.lit, stop_words)).cast("array<string>"))
    own_id = F.col(id_column)
    shared = cut_lineage(
        texts.groupBy(own_id.alias("_shared")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_shared"))

    def pairs(of: DataFrame) -> DataFrame:
        return of.select(own_id.alias("basket_id"), F.explode(kept).alias("item"))

    if shared.isEmpty():
        return pairs(texts)
    same = own_id.eqNullSafe(F.col("_shared"))
    return pairs(texts.join(shared, same, "left_anti")).unionByName(pairs(texts.join(shared, same, "left_semi")).distinct())
