import random
from collections import Counter

from cardrisk.llm.licences import LIKENESS, TEMPLATES, plain, with_notices


def likeness(a, b):
    pairs = [Counter(zip(w, w[1:], strict=False)) for w in ([x for x in map(plain, t.split()) if x] for t in (a, b))]
    return 2 * (pairs[0] & pairs[1]).total() / (pairs[0].total() + pairs[1].total())


def test_notices_are_found_whole_wrapped_and_edited(spark):
    rng = random.Random(9)
    prose = ["the", "of", "and", "software", "is", "license", "under", "tree", "été", "copy"]

    def some():
        return " ".join(rng.choices(prose, k=40))

    expected, texts = [], []
    for name, templates in TEMPLATES.items():
        for template in templates:
            words = template.split()
            if len(words) > 30:
                del words[rng.randrange(len(words))]
                words[rng.randrange(len(words))] = "other"
            expected.append([name])
            texts.append(f"{some()} tree {' '.join(words[:4]).upper()}\n  {' '.join(words[4:])} tree {some()}")
    both = f"{TEMPLATES['MIT'][0]} x y z {TEMPLATES['GPL-3.0'][0]}"
    texts += [both, None, "", "—", some(), "the of " * 50_000, both]
    expected += [["MIT", "GPL-3.0"], [], [], [], [], [], ["MIT", "GPL-3.0"]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, licence int")
    for row in with_notices(docs).collect():
        assert [n.licence for n in row.notices] == expected[row.doc_id], texts[row.doc_id]
        words = [w for w in (texts[row.doc_id] or "").split() if plain(w)]
        for n in row.notices:
            passage = " ".join(words[n.start : n.end])
            assert abs(max(likeness(passage, t) for t in TEMPLATES[n.licence]) - n.likeness) < 1e-9
            assert n.likeness >= LIKENESS


def test_like_notices_of_other_licences_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by"
    gnu += " the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    expected = {
        "This program is free software; " + gnu.format("", "2"): ["GPL-2.0"],
        "This program is free software: " + gnu.format("", "3"): ["GPL-3.0"],
        "This library is free software; " + gnu.format("Lesser", "2.1"): ["LGPL-2.1"],
        "This program is free software: " + gnu.format("Affero", "3"): ["AGPL-3.0"],
        "This program is free software: " + gnu.format("", "9"): [],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the Apache License, Version 7.0": [],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "This work is licensed under the Creative Commons Attribution-Share Alike 2.5 License": ["CC-BY-SA-2.5"],
        "Licensed under CC BY-NC-ND 2.0": ["CC-BY-NC-ND-2.0"],
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any"
        " purpose, commercial or non-commercial, and by any means.": ["Unlicense"],
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this"
        " work.": ["CC0-1.0"],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {row.text: [n.licence for n in row.notices] for row in with_notices(docs).collect()}
    assert found == expected


def test_an_empty_table(spark):
    assert with_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
