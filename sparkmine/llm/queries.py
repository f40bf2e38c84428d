"""The training-data operators over the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import alignment, bpe
from sparkmine.llm.columns import bound_batches
from sparkmine.llm.fingerprints import compare_with_edits
from sparkmine.llm.html_text import extract_main_text
from sparkmine.llm.language_models import score_documents
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.simhash import near_copies as find_near_copies
from sparkmine.llm.substrings import remove_repeated_passages
from sparkmine.llm.suffixes import remove_repeated_bytes
from sparkmine.llm.token_counts import PairMerger, count_tokens
from sparkmine.llm.toxicity import fit_severity, is_toxic
from sparkmine.llm.vector_search import top_k
from sparkmine.llm.vocabularies import tokenizer_file
from sparkmine.sources.tables import read_table
from sparkmine.workspace import cut_lineage

#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 512


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def _range_lengths(ranges: str):
    return F.aggregate(
        ranges, F.lit(0).cast("bigint"), lambda total, r: total + r["last"] - r["first"] + 1
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after passages of 13 words that an earlier document holds go."""
    found = remove_repeated_passages(_documents(spark, data_dir))
    return found.select(
        "doc_id", "n_words", _range_lengths("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left in each document after strings of 100 bytes that also start earlier go."""
    found = remove_repeated_bytes(_documents(spark, data_dir))
    return found.select(
        "doc_id", "n_bytes", _range_lengths("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the first document that near copies lead to."""
    return find_near_copies(_documents(spark, data_dir))


def rotating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 5, 2 and 1 in turn."""
    return {source: (5.0, 2.0, 1.0)[k % 3] for k, source in enumerate(sources)}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mix_sources(documents, rotating_weights).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    bound_batches(spark)
    ranks = bpe.default_ranks()
    encoded = _documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text"), ranks).alias("code"))
    decoded = encoded.select("doc_id", F.col("code.ids").alias("ids")).withColumn("text", bpe.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def weighted_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    return compare_with_edits(_documents(spark, data_dir))


def cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much less a model of documents labelled good is surprised by each document than one of the others."""
    good = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_target")
    )
    # Labels grow with the documents, so they are joined by a shuffle at every size.
    return score_documents(_documents(spark, data_dir).join(good.hint("merge"), "doc_id", "left"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity grade of each document, and whether it counts as toxic."""
    documents = _documents(spark, data_dir)
    model = fit_severity(documents, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    graded = documents.select("doc_id", model.severity(F.col("text")).alias("severity"))
    return graded.withColumn("toxic", is_toxic(F.col("severity")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best inner products for every hundredth embedding against all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("bigint"))
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).filter(finite).select(
        F.col("vec_id").alias("id"), whole.alias("vector")
    )
    return top_k(vectors, vectors.filter(F.col("id") % 100 == 0))


def _read(name: str) -> bytes:
    with open(tokenizer_file(name), "rb") as file:
        return file.read()


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in each document, and how usual those pairs are."""
    files = _read("byte_bpe_50k.json").decode(), _read("piece_bpe_32k.model")
    aligned = alignment.align_documents(_documents(spark, data_dir), *files)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    stored = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.count_links(stored, alignment.shared_pair(*files).sizes).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is longer than a training sequence."""
    bound_batches(spark)
    merger = PairMerger(_read("byte_bpe_50k.json").decode())
    counted = _documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count_tokens(F.col("text"), merger).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
