"""Licence notices and texts in documents, found by comparing word pairs with templates.

Each line, each paragraph and the sentences within are normalised to lower-case words.  Their sets of
neighbouring word pairs are compared with those of the templates by the Dice
coefficient: twice the shared pairs, divided by the pairs of both.  Two sets
can reach a score only if their sizes are close, so most lines meet few
templates, or none.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence and the wording of its notice or of its main paragraph.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                         "in compliance with the License. You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                  "option) any later version.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "All rights reserved": "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:",
}


def template_pairs(text: str) -> list[str]:
    """Distinct neighbouring word pairs of a template."""
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(pairs: list[str], closest: float) -> set[str]:
    """Words of which a similar text must hold at least one.

    A text that reaches the threshold has at least the share ``closest`` of the
    template's pairs, so it can't do without all of some words that occur in more
    than the rest.  Long words are taken first, as few other texts hold them.
    """
    spare = len(pairs) - math.ceil(len(pairs) * closest - 1e-9)
    told, touched = set(), set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if len(touched) > spare:
            break
        told.add(word)
        touched |= {p for p in pairs if word in p.split()}
    return told


def _most_sentences(templates: Mapping[str, str]) -> int:
    """Sentences that a notice may have: one more than the templates, as an abbreviation looks like an end."""
    return 2 + max(len(re.findall(r"[.!?](?:[^\w\s]|_)*(?=\s)", text.strip())) for text in templates.values())


def _with_sentences(units: Column, most: int) -> Column:
    """Each unit, and its runs of up to ``most`` sentences; of a paragraph, only those that no single line holds."""
    def runs(sentences: Column, n: int) -> Column:
        return F.when(F.size(sentences) > n, F.transform(
            F.sequence(F.lit(1), F.size(sentences) - n + 1),
            lambda i: F.btrim(F.array_join(F.slice(sentences, i, n), " "), F.lit(" \n")))).otherwise(F.array().cast("array<string>"))

    units = F.transform(units, lambda u: F.struct(
        F.contains(u, F.lit("\n")).alias("wrapped"),
        F.filter(F.split(u, " ?\x1e[ \x1e]*"), lambda s: F.btrim(s, F.lit(" \n")) != "").alias("sentences")))
    units = F.flatten(F.transform(units, lambda u: F.concat(F.array(F.array_join(u.sentences, " ")), F.filter(
        F.concat(*(runs(u.sentences, n) for n in range(1, most + 1))), lambda t: F.contains(t, F.lit("\n")) == u.wrapped))))
    return F.transform(units, lambda t: F.trim(F.regexp_replace(t, "[ \n]+", " ")))


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def find_licences(docs: DataFrame, templates: Mapping[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Every line, paragraph or run of sentences within one that resembles a licence template.

    Words are runs of letters and digits in lower case.  A paragraph is what
    stands between empty lines; one of a single line counts once.  Sentences end
    with a full stop, exclamation or question mark before white space; a run has
    at most two more of them than the longest template, while lines and
    paragraphs are compared as a whole whatever they hold.

    Returns, for each row, the id, ``n_notices`` and ``notices``: for each of
    these parts whose best template has a score of at least ``threshold``, the
    licence, the score and the normalised text, in that text's order; ties go to
    the first name.  Null and empty texts have none.  Other input columns are
    ignored.
    """
    templates = TEMPLATES if templates is None else templates
    pairs = {name: template_pairs(text) for name, text in templates.items()}
    pairs = {name: p for name, p in pairs.items() if p}
    # 2 * shared / (a + b) >= threshold needs a >= b * threshold / (2 - threshold), and the same the other way round.
    closest = threshold / (2 - threshold)

    def best(size: Column, found: Column) -> Column:
        """The highest score, negated so that ties go to the first name."""
        return F.array_min(F.array(*(F.when(
            size.between(math.ceil(len(p) * closest - 1e-9), math.floor(len(p) / closest + 1e-9)),
            F.struct((F.size(F.array_intersect(found, F.array(*map(F.lit, p)))) * -2.0 / (size + len(p))).alias("order"),
                     F.lit(name).alias("licence"))) for name, p in pairs.items())))

    if not pairs:
        none = F.array().cast("array<struct<licence: string, score: double, text: string>>")
        return docs.select(id_col, F.lit(0).alias("n_notices"), none.alias("notices"))
    sizes = [len(p) for p in pairs.values()]
    least, most = math.ceil(min(sizes) * closest - 1e-9), math.floor(max(sizes) / closest + 1e-9)
    # The character 1E stands for the end of a sentence.
    ends = F.regexp_replace(F.lower(text_col), r"\x1e|[.!?][^\p{L}\p{N}\s]*(?=\s)", " \x1e ")
    plain = docs.select(id_col, F.regexp_replace(ends, r"[^\p{L}\p{N}\n\x1e]+", " ").alias("text"))
    paragraphs = F.filter(F.split("text", "[ \x1e]*\n[ \x1e]*(?:\n[ \x1e]*)+"), lambda p: F.contains(p, F.lit("\n")))
    units = F.concat(F.split("text", "\n"), F.transform(paragraphs, lambda p: F.regexp_replace(p, " ?\n ?", " \n ")))
    # Each step binds what it computes to a field, so that the next ones use it without computing it again.
    told = F.array(*map(F.lit, sorted(set().union(*(telling_words(p, closest) for p in pairs.values())))))

    def likely(units: Column) -> Column:
        units = F.transform(units, lambda u: F.struct(u.alias("text"), F.split(u, " ").alias("words")))
        return F.filter(units, lambda u: (F.size(u.words) > least) & F.arrays_overlap(u.words, told))

    units = likely(_with_sentences(F.transform(likely(units), lambda u: u.text), _most_sentences(templates)))
    # A text has at least as many distinct pairs as distinct words, but for one.
    units = F.filter(units, lambda u: F.size(F.array_distinct(u.words)) <= most + 1)
    units = F.transform(units, lambda u: F.struct(u.text.alias("text"), _pairs(u.words).alias("pairs")))
    units = F.filter(units, lambda u: F.size(u.pairs).between(least, most))
    units = F.transform(units, lambda u: F.struct(u.text.alias("text"), best(F.size(u.pairs), u.pairs).alias("best")))
    units = F.filter(units, lambda u: -u.best.order >= threshold)
    found = F.transform(units, lambda u: F.struct(u.best.licence.alias("licence"), (-u.best.order).alias("score"),
                                                  u.text.alias("text")))
    return (plain.select(id_col, F.coalesce(found, F.array()).alias("notices"))
            .select(id_col, F.size("notices").alias("n_notices"), "notices"))
