"""Held-out accuracy of the toxicity model and of the language-model score, on made-up texts."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from sparkmine.llm import bpe
from sparkmine.llm.language_models import score_documents
from sparkmine.llm.toxicity import fit_severity, is_toxic

CALM = [a + b + c for a in "bdfg" for b in "aeiou" for c in ("n", "ron", "lis", "t")]
RUDE = ["zurk", "vixo", "quarg", "plozz"]  # made-up insults


def texts(rng, count):
    out = []
    for k in range(count):
        words = [rng.choice(CALM) for _ in range(rng.randint(5, 120))]
        toxic = k % 5 == 0
        for _ in range(rng.randint(2, 6) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        out.append((k, " ".join(words).capitalize() + ".", int(toxic)))
    return out


def test_severity_separates_held_out_texts(spark):
    rows = texts(random.Random(8), 1200)
    schema = "doc_id bigint, text string, toxic int"
    known, unseen = spark.createDataFrame(rows[:800], schema), spark.createDataFrame(rows[800:] + [(5000, None, 0), (5001, "", 0)], schema)
    model = fit_severity(known.drop("toxic"), known.drop("text"))
    graded = unseen.withColumn("severity", model.severity(F.col("text"))).withColumn("found", is_toxic(F.col("severity")))
    wrong = graded.filter("found <> (toxic = 1)").count()
    assert wrong <= 4
    mild, severe = graded.select(
        model.severity(F.lit("ban zurk vixo")).alias("a"), model.severity(F.lit("ban zurk vixo quarg plozz")).alias("b")
    ).first()
    assert 0.5 < mild < severe <= 2
    nothing = fit_severity(known.drop("toxic").limit(0), known.drop("text"))
    assert unseen.filter(is_toxic(nothing.severity(F.col("text")))).count() == 0


def test_target_like_texts_score_lower(spark):
    rng = random.Random(9)
    rows = []
    for k in range(400):
        good = k % 2 == 0
        letters = "aeinrst " if good else "aeinrst #%"
        text = "".join(rng.choice(letters) for _ in range(200))
        rows.append((k, text, good if k < 200 else None))
    rows += [(400, None, True), (401, "ab", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, is_target boolean").repartition(3)
    scores = {r.doc_id: (r.n_tokens, r.loss_difference) for r in score_documents(df).collect()}
    tokens, _ = bpe.encode_texts(bpe.Encoder(bpe.default_ranks()), pa.array([rows[0][1]]))
    assert len(scores) == len(rows) and scores[400] == (0, 0) and scores[401] == (0, 0) and scores[0][0] == len(tokens[0]) // 4 - 1
    ranked = sorted(range(200, 400), key=lambda k: scores[k][1])
    assert sum(k % 2 == 0 for k in ranked[:100]) >= 95
    assert score_documents(df.limit(0)).count() == 0


def test_word_order_counts(spark):
    """Both kinds of text hold the same words as often, with the same letters where words meet."""
    rng = random.Random(10)
    words = ["the", "time", "take", "three", "true", "type", "table", "these"]
    rows = []
    for k in range(200):
        order = [rng.randrange(8)]
        while len(order) < 80:
            order.append((order[-1] + rng.choice([1, 2])) % 8)
        if k % 2:
            rng.shuffle(order)
        rows.append((k, " ".join(words[j] for j in order), k % 2 == 0 if k < 100 else None))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, is_target boolean").repartition(3)
    scores = {r.doc_id: r.loss_difference for r in score_documents(df).collect()}
    ranked = sorted(range(100, 200), key=scores.get)
    assert sum(k % 2 == 0 for k in ranked[:50]) >= 48
