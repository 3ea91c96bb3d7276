"""Held-out accuracy of both classifiers on made-up texts, and odd rows."""

import random

from atlasflow.llm.labelled import labelled_sample
from atlasflow.llm.quality import fit_quality, quality_score
from atlasflow.llm.toxicity import fit_toxicity, toxicity

WORDS = ["river", "stone", "paper", "window", "garden", "market", "letter", "song", "winter", "table", "bread", "road"]
INSULTS = ["grubblehead", "snortface"]  # invented


def sentences(rng, n):
    return [" ".join(rng.choices(WORDS, k=8)).capitalize() + "." for _ in range(n)]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        text = " ".join(sentences(rng, 6))
        junk = i % 4 == 0
        rows.append((i, text.replace(" ", "## ") if junk and i % 8 else text.upper().replace(" ", "!! ") if junk else text, int(not junk)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = fit_quality(labelled_sample(table, table.where("doc_id % 3 <> 0"), "quality", 200))
    got = {r.doc_id: r.score for r in table.select("doc_id", quality_score("text", model).alias("score")).collect()}
    assert all((got[i] >= 0.3) == bool(label) for i, _, label in rows)
    assert 0 <= got[900] == got[901] <= 1


def test_toxic_sentences_are_found(spark):
    rng = random.Random(2)
    rows, where = [], {}
    for i in range(600):
        text = sentences(rng, 12)
        if i % 6 == 0:
            where[i] = rng.randrange(12)
            text[where[i]] = text[where[i]].replace(" ", f" {rng.choice(INSULTS)} ", 1)
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, "...", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled_sample(table, table.where("doc_id % 5 <> 0"), "toxic", 400))
    got = {r.doc_id: r.found for r in table.select("doc_id", toxicity("text", model).alias("found")).collect()}
    for i, _, label in rows:
        assert (got[i].score >= 0.3) == bool(label)
        assert [s.sentence for s in got[i].sentences] == ([where[i]] if label else [])
    assert all(got[i].score == 0 and got[i].sentences == [] for i in (900, 901, 902))


def test_without_labels(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, label int")
    assert table.select(quality_score("text", fit_quality(none))).first()[0] == 0.5
    assert table.select(toxicity("text", fit_toxicity(none)).score).first()[0] < 0.3
    assert table.limit(0).select(quality_score("text", fit_quality(none))).count() == 0
