"""Named frequent-itemset jobs over word baskets, co-rated businesses and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import businesses as biz
from sparkmine.operators import itemsets, sketches, words
from sparkmine.operators.rules import association_rules
from sparkmine.plans.common import job_dir, write_and_reload
from sparkmine.plans.ratings import clean_train
from sparkmine.sources import files, tables
from sparkmine.workspace import cut_lineage

# Support of the word-basket jobs, as a fraction of the baskets (rounded up).
WORD_SUPPORT_FRACTION = 0.05
# Least share of the baskets with a rule's words that also hold the further one.
RULE_CONFIDENCE = "0.5"
# Number of chunks of SON's first pass (chunk = basket_id mod chunks).
SON_CHUNKS = 4
# Level whose candidates the level-candidate job forms.
CANDIDATE_LEVEL = 3
# Support of the co-rating and category jobs, as a fraction of their baskets.
CO_RATED_SUPPORT_FRACTION = 0.01
CATEGORY_SUPPORT_FRACTION = 0.01
# Report and exclusion bounds of the approximate frequent-word job.
APPROX_REPORT_FRACTION = 0.01
APPROX_ERROR_FRACTION = 0.005


def word_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return itemsets.basket_pairs(tables.basket_items(spark, sf_dir))


def _word_support(pairs: DataFrame) -> int:
    return itemsets.support_count(WORD_SUPPORT_FRACTION, itemsets.count_baskets(pairs))


def basket_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return itemsets.baskets(word_pairs(spark, sf_dir))


def frequent_single_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = word_pairs(spark, sf_dir)
    return itemsets.frequent_items(pairs, _word_support(pairs))


def frequent_pair_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = word_pairs(spark, sf_dir)
    return itemsets.pair_candidates(
        itemsets.frequent_items(pairs, _word_support(pairs)).select("item")
    )


def apriori_level_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = cut_lineage(word_pairs(spark, sf_dir))
    k = CANDIDATE_LEVEL
    frequent = itemsets.apriori(pairs, _word_support(pairs), max_size=k - 1)
    return itemsets.level_candidates(frequent.where(F.col("size") == k - 1), k)


def son_local_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = cut_lineage(word_pairs(spark, sf_dir))
    return itemsets.son_local_candidates(pairs, _word_support(pairs), SON_CHUNKS)


def son_candidate_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = cut_lineage(word_pairs(spark, sf_dir))
    return itemsets.son_candidate_support(pairs, _word_support(pairs), SON_CHUNKS)


def _mined_words(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, int]:
    """The frequent word sets and the number of baskets."""
    pairs = cut_lineage(word_pairs(spark, sf_dir))
    n = itemsets.count_baskets(pairs)
    return itemsets.apriori(pairs, itemsets.support_count(WORD_SUPPORT_FRACTION, n)), n


def _frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _mined_words(spark, sf_dir)[0]


def itemset_association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rules "baskets with these words also hold that word" that are right for at least half of them."""
    found, n = _mined_words(spark, sf_dir)
    return association_rules(found, n, RULE_CONFIDENCE)


def write_itemset_report(lines: DataFrame, path: str) -> None:
    """The report file: one line per size, sizes ascending, blank line between sizes."""
    if lines.isEmpty():
        files.write_text_lines(lines.select(F.lit("").alias("line")).limit(0), path)
        return
    ordered = itemsets.report_text(lines).orderBy("size", "pos")
    files.write_text_lines(ordered, path)


def son_frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every word set in at least 5% of the baskets, found level by level; also writes the text report."""
    out = job_dir(spark, "son_frequent_itemsets")
    found = write_and_reload(_frequent_words(spark, sf_dir), f"{out}/itemsets")
    write_itemset_report(itemsets.report_lines(found), f"{out}/report")
    return found


def itemset_report_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = job_dir(spark, "itemset_report_lines")
    lines = write_and_reload(itemsets.report_lines(_frequent_words(spark, sf_dir)), f"{out}/lines")
    write_itemset_report(lines, f"{out}/report")
    return lines


def itemset_size_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return itemsets.size_summary(_frequent_words(spark, sf_dir))


def co_rated_business_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sets of businesses rated together by at least 1% of the rating accounts."""
    pairs = itemsets.basket_pairs(clean_train(spark, sf_dir), "user_id", "business_id")
    baskets = cut_lineage(itemsets.baskets(pairs))
    n = baskets.count()
    return itemsets.fpgrowth_itemsets(baskets, itemsets.support_count(CO_RATED_SUPPORT_FRACTION, n), n)


def business_category_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sets of categories found together on at least 1% of the current businesses."""
    current = biz.current_snapshot(tables.businesses(spark, sf_dir))
    pairs = itemsets.basket_pairs(biz.current_categories(current), "business_id", "category")
    s = itemsets.support_count(CATEGORY_SUPPORT_FRACTION, itemsets.count_baskets(pairs))
    return itemsets.apriori(pairs, s)


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words in at least 1% of baskets (none under 0.5%) with basket counts."""
    return sketches.widespread_items(
        word_pairs(spark, sf_dir), APPROX_REPORT_FRACTION, APPROX_ERROR_FRACTION
    )


def text_basket_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct words of each document, written as ``basket_id,item`` lines and read back from them."""
    path = f"{job_dir(spark, 'text_basket_pairs')}/pairs"
    documents = tables.read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    files.export_csv(words.text_words(documents, "doc_id", "text"), path, header=False)
    # Words hold no quotes or line breaks, so large files can be split between tasks.
    return spark.read.schema("basket_id bigint, item string").csv(path)
