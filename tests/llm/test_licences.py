"""Licence templates against a direct comparison of every line, paragraph and run of sentences; the texts are made up."""

import random
import re

from atlasflow.llm.licences import TEMPLATES, find_licences, template_pairs


def with_sentences(unit):
    """The unit and its runs of up to three sentences; of a paragraph, those that span lines."""
    sentences = [s for s in re.split(r"[.!?](?:[^\w\s]|_)*(?=\s)", unit) if re.search(r"[^\W_]", s)]
    runs = [re.sub(r"^[\W_]+|[\W_]+$", "", " ".join(sentences[i:i + n]))
            for n in (1, 2, 3) if n < len(sentences) for i in range(len(sentences) - n + 1)]
    return [unit, *(r for r in runs if ("\n" in r) == ("\n" in unit))]


def expected(text, threshold=0.8):
    lines = (text or "").split("\n")
    paragraphs = [p for p in re.split(r"[^\w\n]*\n[^\w\n]*(?:\n[^\w\n]*)+", text or "") if "\n" in p]
    found = []
    for unit in (part for whole in [*lines, *paragraphs] for part in with_sentences(whole)):
        pairs = set(template_pairs(unit))
        scores = [(-2 * len(pairs & set(t)) / (len(pairs) + len(t)), name)
                  for name, t in ((n, template_pairs(t)) for n, t in TEMPLATES.items())]
        if pairs and -min(scores)[0] >= threshold:
            found.append((min(scores)[1], round(-min(scores)[0], 9)))
    return found


def test_matches_direct_comparison(spark):
    rng = random.Random(1)
    texts = [None, "", "\n\n", "license", "All rights reserved.", "© 2020 Someone. All rights reserved!", "x\n  RELEASED under the MIT license\ny"]
    for name, text in TEMPLATES.items():
        words = text.split()
        wrapped = "\n".join(" ".join(words[i:i + 9]) for i in range(0, len(words), 9))
        texts += [text, f"Foo bar.\n\n{wrapped}\n\nBaz.", f"before {text}", f"Foo bar. {text} Baz foo.", f"Foo bar baz. {wrapped} Baz foo bar.", text.replace("the", "a")]
        for _ in range(6):
            changed = [w for w in words if rng.random() > 0.1]
            changed.insert(rng.randrange(len(changed) + 1), "été")
            texts.append(" ".join(changed))
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts[:9]])], "doc_id long, text string, notices string")
    got = {r.doc_id: r for r in find_licences(table).collect()}
    assert len(got) == len(texts) + 9
    for i, text in enumerate(texts):
        assert [(n.licence, round(n.score, 9)) for n in got[i].notices] == expected(text), text
        assert got[i].n_notices == len(got[i].notices)


def test_no_templates_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.")], "doc_id long, text string")
    assert find_licences(docs, {}).first().n_notices == 0
    assert find_licences(docs.limit(0)).count() == 0


def test_notice_within_a_longer_line(spark):
    texts = ["(c) 2020 Someone. All rights reserved!", "One two three. All rights\nreserved. Four five six."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_licences(docs).collect():
        assert [tuple(n) for n in row.notices] == [("All rights reserved", 1.0, "all rights reserved")]
