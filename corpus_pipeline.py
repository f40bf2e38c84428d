"""From raw documents to token ids, in stages that are written and read again."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import bpe
from sparkmine.llm.columns import bound_batches, own_ids, row_key
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.queries import rotating_weights
from sparkmine.llm.simhash import near_copies
from sparkmine.llm.suffixes import remove_repeated_bytes
from sparkmine.llm.toxicity import fit_severity, is_toxic
from sparkmine.sources.tables import read_table
from sparkmine.workspace import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is below toxic; null and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    model = fit_severity(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), labels)
    return docs.filter(~is_toxic(model.severity(F.col("text"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that SimHash links. Rows that share an id, or
    have none, go only if their texts are near copies."""
    rows = own_ids(docs, "doc_id", "text")
    groups = near_copies(rows.select("id", "row.text"), "id")
    first = groups.filter(F.col("id").eqNullSafe(F.col("component_id"))).select(row_key("id").alias("id"))
    return rows.join(first, "id").select("row.*")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the byte strings that also start earlier; characters cut in half go as well.
    A null text stays null."""

    def over(kept: pa.Array) -> pa.Array:
        return pa.array([k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())

    text = F.when(F.col("text").isNotNull(), F.arrow_udf(over, "string")("kept"))
    cut = remove_repeated_bytes(docs).withColumn("text", text)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; one that is cut counts if half of it is taken."""
    rows = own_ids(docs, "doc_id", "text")
    shares = mix_sources(rows.select("id", "row.text", "row.source"), rotating_weights, "id")
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    taken = cut_lineage(shares.select("id", copies.alias("copies")).filter("copies > 0"))
    repeated = rows.join(taken, "id")
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text as little-endian 32-bit numbers, the byte offsets of its pieces, and
    whether decoding the ids gives the text back."""
    bound_batches(spark)
    ranks = bpe.default_ranks()
    coded = docs.select("doc_id", "source", "lang", bpe.encode(F.col("text"), ranks).alias("code"))
    ids = F.col("code.ids")
    return coded.select(
        "doc_id", "source", "lang", (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"), ids.alias("ids"),
        F.col("code.ends").alias("ends"), F.col("code.decodes").alias("decodes"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_copies", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("source_mix", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is a Parquet table in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
