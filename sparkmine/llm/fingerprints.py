"""Fingerprints of weighted word sets by consistent weighted sampling, in built-in functions only.

For each of its samples, a word of weight w (how often the text holds it) draws r and c from
Gamma(2, 1) and b from [0, 1), all fixed by the word and the sample's number, and gets
``t = floor(ln w / r + b)`` and ``ln a = ln c - r (t - b + 1)``. The sample is the pair (word, t)
with the least a. Two texts get the same pair with a probability of their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.columns import NO_ID, row_key

#: The two texts whose fingerprints one row compares.
SIDES = ("own", "other")
#: Samples of a text, and how many of them one row draws. The JVM interprets methods of over 8,000 bytes,
#: and the method that draws a row's samples grows with their number.
SAMPLES, PER_ROW = 64, 2
#: Most gamma draws are taken from as many equally likely values. Large r and small c decide the least a
#: of a long text, so the outermost TAIL values of each stand for draws that are made exactly.
QUANTILES, TAIL = 1 << 11, 1 << 4
#: Documents in a range of ids, and the most ranges; both only set the layout.
RANGE_ROWS, MOST_RANGES = 200, 20_000


def _gamma_quantiles(places: list[float]) -> list[float]:
    """Gamma(2, 1) values x with 1 - (1 + x) exp(-x) = p for ascending p, by Newton's method."""
    values, x = [], 0.01
    for p in places:
        for _ in range(50):
            step = (1 - (1 + x) * math.exp(-x) - p) / (x * math.exp(-x))
            x = max(x - step, x / 2)
            if abs(step) < 1e-12 * x:
                break
        values.append(x)
    return values


def _lookup(values: list[float]) -> str:
    return f"cast(split('{','.join(map(repr, values))}', ',') as array<double>)"


def _uniform(draw: str, number: int) -> str:
    """Another number between 0 and 1 for a draw."""
    return f"((shiftrightunsigned(xxhash64({draw}, {number}), 11) + 0.5D) / {1 << 53}D)"


def _large(draw: str) -> str:
    """A Gamma(2, 1) value above all but TAIL / QUANTILES of them: the bound and one exponential
    draw, or two with a probability of 1 / (1 + bound)."""
    bound = _gamma_quantiles([1 - TAIL / QUANTILES])[0]
    second = f"CASE WHEN {_uniform(draw, 1)} < {1 / (1 + bound)!r}D THEN ln({_uniform(draw, 2)}) ELSE 0D END"
    return f"{bound!r}D - ln({_uniform(draw, 3)}) - {second}"


def _log_small(draw: str) -> str:
    """Logarithm of a Gamma(2, 1) value below all but TAIL / QUANTILES of them, by the series
    ln x = ln s + s / 3 + 7 s**2 / 72 with s = sqrt(2 p)."""
    u, most = _uniform(draw, 4), 2 * TAIL / QUANTILES
    return f"0.5D * ln({most!r}D * {u}) + sqrt({most!r}D * {u}) / 3D + {7 * most / 72!r}D * {u}"


def _samples(weights: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and, for the weights of either side, ``own`` and ``other``: for each sample the least a
    (in steps of 2**-29 of its logarithm), with 24 bits that stand for (word, t). Samples are drawn in
    groups, one row for each; both sides use the same draws."""
    gamma = _gamma_quantiles([(k + 0.5) / QUANTILES for k in range(QUANTILES)])
    scale, log_shape = _lookup(gamma), _lookup([math.log(x) for x in gamma])
    each = range(PER_ROW)
    index = QUANTILES - 1
    rows = weights.select(*keys, "term", *SIDES, F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // PER_ROW - 1))).alias("part"))
    drawn = rows.select(*keys, "part", *SIDES, *(F.expr(f"xxhash64(term, part, {k})").alias(f"d{k}") for k in each))
    gammas = drawn.select(
        *keys, "part", *SIDES, *(f"d{k}" for k in each),
        *(F.expr(
            f"CASE WHEN (d{k} & {index}) >= {QUANTILES - TAIL} THEN {_large(f'd{k}')}"
            f" ELSE ({scale})[cast(d{k} & {index} as int)] END"
        ).alias(f"r{k}") for k in each),
        *(F.expr(
            f"CASE WHEN (shiftright(d{k}, 11) & {index}) < {TAIL} THEN {_log_small(f'd{k}')}"
            f" ELSE ({log_shape})[cast(shiftright(d{k}, 11) & {index} as int)] END"
        ).alias(f"c{k}") for k in each),
        *(F.expr(f"(shiftright(d{k}, 24) & 1048575) / 1048576D").alias(f"b{k}") for k in each),
    )
    floors = gammas.select("*", *(F.expr(f"floor({side} / r{k} + b{k})").alias(f"{side}_{k}") for side in SIDES for k in each))
    least = [
        F.expr(
            f"min(shiftleft(cast((c{k} - r{k} * ({side}_{k} - b{k} + 1D) + 256D) * 536870912D as bigint), 24)"
            f" | ((shiftright(d{k}, 40) ^ ({side}_{k} * 40503)) & 16777215))"
        ).alias(f"{side}_{k}")
        for side in SIDES for k in each
    ]
    parts = floors.groupBy(*keys, "part").agg(*least)
    columns = (F.array(*(f"{side}_{k}" for k in each)).alias(side) for side in SIDES)
    listed = F.array_sort(F.collect_list(F.struct("part", *columns)))
    return parts.groupBy(*keys).agg(listed.alias("parts")).select(
        *keys, *(F.flatten(f"parts.{side}").alias(side) for side in SIDES)
    )


def _likeness(a: str, b: str) -> Column:
    same = F.aggregate(
        F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda total, x: total + x
    )
    return same / F.lit(float(SAMPLES))


def _text(samples: str) -> Column:
    return F.array_join(
        F.transform(samples, lambda s: F.lower(F.lpad(F.hex(s.bitwiseAND(F.lit(0xFFFFFF))), 6, "0"))), ""
    )


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with the samples of the texts ``own`` and ``other``, for rows where one has a word.

    A word is a run of characters other than ASCII white space. ``keys`` tell the rows apart. The
    samples of a text without words are null.
    """
    sides = texts.select(*keys, F.posexplode(F.array(*SIDES)).alias("side", "text"))
    words = sides.select(*keys, "side", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    weights = words.filter("word != ''").select(*keys, "side", F.xxhash64("word").alias("term")).groupBy(*keys, "term").agg(
        *(F.log(F.sum(F.when(F.col("side") == k, 1.0).otherwise(0.0))).alias(side) for k, side in enumerate(SIDES))
    )
    return _samples(weights, keys)


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy, and compare it with the copy and the next document.

    The copy's last quarter (rounded down, in characters) is replaced by the first as many
    characters, or all, of the next document by ascending id; the last document is followed by the
    first. A null text is empty. Texts without words have a fingerprint of zeros, are like one
    another (1) and unlike others (0). Rows with equal ids follow one another by their texts; a null
    id comes first.
    """
    rows = documents.select(
        row_key(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("place", F.col("id").cast("double"))
    count, low = rows.agg(F.count("*"), F.min("place")).first()
    ranges = max(1, min(count // RANGE_ROWS, MOST_RANGES))
    cuts = rows.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    heads = sorted({low if low is not None else 0.0, *cuts})
    splits = [-math.inf, *heads[1:], math.inf]
    found = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(rows) if len(splits) > 2 else rows.withColumn("bucket", F.lit(0.0))
    found = found.withColumn("range", F.col("bucket").cast("int"))
    # The first document of each range is also laid at the end of the range before it.
    last = len(splits) - 2
    is_head = F.col("place") == F.element_at(F.expr(_lookup(heads)), F.col("range") + 1)
    wraps = F.col("range") == 0
    before = F.struct(F.when(wraps, last).otherwise(F.col("range") - 1).alias("range"), F.when(wraps, 2).otherwise(1).alias("extra"))
    own = F.struct("range", F.lit(0).alias("extra"))
    laid = found.select(
        "id", "text", F.explode(F.when(is_head, F.array(own, before)).otherwise(F.array(own))).alias("at")
    ).select(
        # Never null, so that both uses of this table below share one shuffle.
        F.coalesce("at.range", F.lit(0)).alias("range"), F.coalesce("at.extra", F.lit(0)).alias("extra"), "id", "text"
    )
    order = Window.partitionBy("range").orderBy(F.col("extra") == 2, "id", "extra", "text")
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = laid.select(
        "range", "extra", "id", "text", F.row_number().over(order).alias("row"), F.lead("text").over(order).alias("next")
    ).select(
        "range", "row", "extra", "id", "text", n.cast("bigint").alias("n_chars"),
        F.when(F.col("extra") == 0, F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next", F.lit(1), cut))).alias("edited"),
    )
    pairs = fingerprints(edited.select("range", "row", F.col("text").alias("own"), F.col("edited").alias("other")), ["range", "row"])
    none = F.array_repeat(F.lit(0).cast("bigint"), SAMPLES)
    facts = edited.select("range", "row", "extra", "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    joined = facts.join(pairs, ["range", "row"], "left").select(
        *facts.columns, *(F.when(F.col(side)[0].isNull(), none).otherwise(F.col(side)).alias(side) for side in SIDES)
    )
    following = joined.withColumn("next", F.lead("own").over(Window.partitionBy("range").orderBy("row")))
    return following.filter("extra = 0").select(
        F.nullif("id", F.lit(NO_ID)).alias(id_column), "n_chars", "edited_sha256",
        _text("own").alias("fingerprint"), _text("other").alias("edited_fingerprint"),
        _likeness("own", "other").alias("near_edited"), _likeness("own", "next").alias("near_next"),
    )
