"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

The sorted words make a trie whose nodes are their beginnings, and the reversed words one whose nodes
are their ends. Both kinds of nodes get numbers. A word without its letter i is then a pair of numbers:
the node before the letter and the node after it. A whole word is such a pair at each of its places, so
an equi-join on two integers finds every word that one deletion makes of another, and every two words
that differ in one letter. A pair of nodes has at most one word for each letter of the alphabet and one
without it, so its rows are few whatever the number of words.
"""

from __future__ import annotations

import math
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.workspace import cut_lineage

#: Distinct words that one task numbers.
RANGE_WORDS = 50_000


def letter_runs(text: Column, least: int) -> Column:
    """The runs of at least ``least`` Latin-1 letters in a text, with A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{least},}})"), F.lit(1))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Spark's lower() is quick, but changes accented capitals too.
    return F.transform(runs, lambda w: F.when(w.rlike("[\\u00C0-\\u00DE]"), F.translate(w, capitals, capitals.lower())).otherwise(F.lower(w)))


def _ranges(words: DataFrame, count: int) -> tuple[DataFrame, dict[int, tuple[str, str, list[int]]]]:
    """Words dealt into sorted ranges; and for each range its last word, the word before the range, and
    the nodes of that word. Only one word of each range passes through the driver."""
    dealt = words.repartitionByRange(max(1, math.ceil(count / RANGE_WORDS)), "word")
    placed = cut_lineage(dealt.withColumn("range", F.spark_partition_id()))
    borders, before, nodes = {}, "", [-1]
    for key, last in sorted(placed.groupBy("range").agg(F.max("word")).collect()):
        borders[key] = last, before, nodes
        shared = len(commonprefix([before, last]))
        nodes = [*nodes[: shared + 1], *(_border_node(key, k) for k in range(shared + 1, len(last) + 1))]
        before = last
    return placed, borders


def _border_node(key: int, depth: int) -> int:
    """The number of a node that the range ``key`` begins and that its last word has: a later range may
    go on with it, so the number depends on nothing else."""
    return -(key << 32 | depth) - 2


def number_nodes(words: DataFrame, count: int) -> DataFrame:
    """``word``, ``id`` and ``nodes``: the number of each of its beginnings, from none to all letters.

    ``words`` are distinct, and about ``count``. Equal beginnings have equal numbers, different ones
    different numbers. Ids ascend with the words in code-point order.
    """
    placed, borders = _ranges(words, count)

    def over(rows: pa.Table) -> pa.Table:
        key = rows["range"][0].as_py()
        last, before, nodes = borders[key]
        found, made, own = [], key << 32, sorted(rows["word"].to_pylist())
        for word in own:
            shared, of_last = len(commonprefix([before, word])), len(commonprefix([last, word]))
            nodes = nodes[: shared + 1]
            for depth in range(shared + 1, len(word) + 1):
                made += 1
                nodes.append(_border_node(key, depth) if depth <= of_last else made)
            found.append(nodes)
            before = word
        ids = pa.array(range(key << 32, (key << 32) + len(own)), pa.int64())
        return pa.table({"word": pa.array(own, pa.string()), "id": ids, "nodes": pa.array(found, pa.list_(pa.int64()))})

    return placed.groupBy("range").applyInArrow(over, "word string, id bigint, nodes array<bigint>")


def _keys(words: DataFrame) -> DataFrame:
    """``before``, ``after`` and ``word`` (its ``n``, negative ``id`` and ``kind``) for each place of each word.

    Kind 0 is the whole word. 1 and 2 lack the letter between the two nodes: deleting any letter of a run
    gives the same word, so only the first of a run, kind 1, stands for a deletion.
    """
    length = F.size("before") - 1
    places = F.sequence(F.lit(0), length)

    def whole(i: Column) -> Column:
        return F.struct(F.get("before", i).alias("before"), F.get("after", length - i).alias("after"), F.lit(0).alias("kind"))

    def shorter(i: Column) -> Column:
        repeats = (i > 0) & (F.get("letters", i) == F.get("letters", i - 1))
        return F.struct(
            F.get("before", i).alias("before"), F.get("after", length - i - 1).alias("after"), F.when(repeats, 2).otherwise(1).alias("kind"))

    keys = F.concat(F.transform(places, whole), F.transform(F.slice(places, F.lit(1), length), shorter))
    return words.select("id", "n", F.explode(keys).alias("key")).select(
        "key.before", "key.after", F.struct("n", (-F.col("id")).alias("id"), "key.kind").alias("word"))


def _near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (count and negative id of the most frequent near word) of the words
    that have one."""

    def near(a: Column, b: Column) -> Column:
        replaced = (a["kind"] > 0) & (b["kind"] > 0) & (a["id"] != b["id"])
        return replaced | (a["kind"] + b["kind"] == 1)

    groups = _keys(words).groupBy("before", "after").agg(F.collect_list("word").alias("words")).filter(F.size("words") > 1)
    others = groups.select(F.explode("words").alias("own"), "words").select(
        (-F.col("own.id")).alias("id"), F.filter("words", lambda w: near(F.col("own"), w)).alias("others"))
    found = others.filter(F.size("others") > 0).select("id", F.size("others").alias("n_near"), F.array_max("others").alias("best"))
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("best.n", "best.id")).alias("best"))


def group_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Each distinct ``word`` with the form that it probably misspells.

    ``words`` has a row for each occurrence. Null words and those of fewer than ``min_letters`` letters or
    ``min_count`` occurrences are left out. Returned are ``word``; ``form``, its most frequent near word (the
    smallest in code-point order of equals), if that is at least ``factor`` (over 1) times as frequent, else
    null; ``root``, where forms lead in the end, or the word itself; ``n``, its occurrences; ``n_near``, its
    near words; and ``form_n``, the form's occurrences. Words of any length are compared in full.
    """
    if factor <= 1:
        raise ValueError("factor must be over 1, or forms could lead in a circle")
    counted = cut_lineage(words.select("word").filter(F.char_length("word") >= min_letters).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= min_count))
    count = counted.count()
    before = number_nodes(counted.select("word"), count)
    after = number_nodes(counted.select(F.reverse("word").alias("word")), count)
    joined = counted.join(before.withColumnRenamed("nodes", "before"), "word").join(
        after.select(F.reverse("word").alias("word"), F.col("nodes").alias("after")), "word")
    numbered = cut_lineage(joined.withColumn("letters", F.split("word", "")))
    near = numbered.select("id", "word", "n").join(_near_words(numbered), "id", "left")
    is_form = F.col("best.n") >= factor * F.col("n")
    found = cut_lineage(near.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.id")).alias("form_id"), F.when(is_form, F.col("best.n")).alias("form_n")))
    roots = _follow(found.filter("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id")))
    names = found.select("id", "word")
    named = roots.join(names.toDF("root_id", "root"), "root_id").select("id", "root")
    forms = names.toDF("form_id", "form")
    return found.join(forms, "form_id", "left").join(named, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(steps: DataFrame) -> DataFrame:
    """``id`` and the last ``root_id`` that steps lead to. Each round doubles the steps taken, and every
    step leads to a more frequent word by a factor, so there are few rounds."""
    while True:
        further = steps.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        moved = cut_lineage(steps.join(further, "root_id", "left").select(
            "id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("id", "root_id")
        if moved.filter("moved").isEmpty():
            return steps
