"""The corpus queries against direct computations, and both classifiers' sums; all texts are made up."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from atlasflow.llm import queries
from atlasflow.llm.quality import LabelledVectors, _votes
from atlasflow.llm.text_arrays import flat_texts
from atlasflow.llm.toxicity import ToxicWords, _scored

WORDS = re.compile(r"[^ \t-\r]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents that share passages, lines and benchmark items, and the documents as a dict."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(60)] + ["É", "Ab"]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "\n"]) for _ in range(n))

    passage, line, item = prose(30), "A Line That Comes Back", prose(14)
    docs = {i: prose(rng.randrange(60)) for i in range(80)}
    for i in range(0, 80, 7):
        docs[i] += rng.choice([passage, f"\n {line.upper() if i % 2 else line}\t\n", item]) + prose(5)
    docs |= {80: None, 81: "", 82: "\n\n", 83: docs[7], 84: item.upper()}
    folder = str(tmp_path_factory.mktemp("corpus"))
    items = {"q1": item, "q2": "w1 w2 w3", "q3": None, "q4": passage}
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(60)]
    for name, rows, schema in (("documents", [(i, t, "en", "s") for i, t in docs.items()], "doc_id long, text string, lang string, source string"),
                               ("benchmark", list(items.items()), "item_id string, text string"), ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs, items


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repeated_passages(spark, corpus):
    seen, want = set(), {}
    for i, text in sorted(corpus[1].items()):
        own = WORDS.findall(text or "")
        gone = set()
        for at in range(len(own) - 19):
            window = tuple(own[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    assert rows_of(queries.repeated_passages(spark, corpus[0])) == want and any(w[1] for w in want.values())


def test_shared_lines(spark, corpus):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for i, text in corpus[1].items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, text in corpus[1].items():
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or i == min(holders[key(x)])]
        want[i] = (len(lines), len(lines) - len(left), sha("\n".join(left)))
    assert rows_of(queries.shared_lines(spark, corpus[0])) == want and any(w[1] for w in want.values())


def test_benchmark_leaks(spark, corpus):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for name, text in corpus[2].items():
        own = words(text)
        for at in range(max(len(own) - 9, 1 if own else 0)):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(name)
    want = {}
    for i, text in corpus[1].items():
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                names = windows.get(tuple(own[at:at + size]))
                if names:
                    hit.update(range(at, at + size))
                    found |= names
        want[i] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert rows_of(queries.benchmark_leaks(spark, corpus[0])) == want and any(w[4] for w in want.values())


@pytest.mark.parametrize("query, folds, held_out", [(queries.document_quality, 5, 0), (queries.document_toxicity, 4, 2)])
def test_folds_and_predictions(spark, corpus, query, folds, held_out):
    rows = query(spark, corpus[0]).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % folds == held_out for i in corpus[1]}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)


def test_votes_of_the_nearest_vectors():
    rng = np.random.default_rng(1)
    labelled, asked = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.standard_normal((40, 6)), rng.standard_normal((9, 6))))
    model = LabelledVectors(np.zeros(6), np.eye(6), labelled, rng.integers(0, 2, 40).astype(np.float32))
    want = []
    for v in asked:
        near = sorted(range(40), key=lambda j: -float(v @ labelled[j]))[:15]
        weights = [max(float(v @ labelled[j]), 1e-3) ** 8 for j in near]
        want.append(sum(w * model.labels[j] for w, j in zip(weights, near)) / sum(weights))
    assert _votes(asked, model, 15) == pytest.approx(want)


def test_a_text_is_toxic_if_any_sentence_is():
    rng = np.random.default_rng(2)
    model = ToxicWords(rng.standard_normal(1 << 18).astype(np.float32), -1.0)
    texts = ["One two three. Four five!", "six seven", "", "One two three."]
    whole = _scored(flat_texts(pa.array(texts)), model, 0.0).to_pylist()
    for told in whole:
        assert told["score"] == pytest.approx(1 - math.prod(1 - s["score"] for s in told["sentences"]))
    assert len(whole[0]["sentences"]) == 2 and whole[0]["sentences"][0]["score"] == pytest.approx(whole[3]["score"])
