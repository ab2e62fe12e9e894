import random
import re

from cardrisk.llm.personal_data import FORMATS, with_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(d) for d in value if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_matches(text):
    kinds = list(PLAIN)
    found = [
        (m.start(), kinds.index(k), m.end())
        for k in kinds
        for m in re.finditer(PLAIN[k], text or "")
        if passes(k, m[0])
    ]
    return sorted(found)


def test_formats_match_as_the_plain_patterns_do(spark):
    # All identifiers here are made up for the test.
    rng = random.Random(8)
    parts = ["a.b+c@d-e.org", "x@y", "_q@r.s.t", "10.0.0.1", "300.1.1.1", "0255.1.2.3", ".5.6.7.8", "é😀"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+49.30", "+4930123456-", "7"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n", ", "]) for _ in range(rng.randrange(12))) for _ in range(400)]
    texts += [None, "", "a" * 100_000, "1" * 100_000, "a@b" + ".c" * 50_000, "+1" + "(" * 50_000, "1.2.3.4 " * 3000, texts[0]]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = with_personal_data(docs).collect()
    assert len(found) == len(texts) and list(PLAIN) == list(FORMATS)
    for row in found:
        assert [(m.start, m.rank, m.end) for m in row.matches] == plain_matches(texts[row.doc_id])
        assert set(row.matches) <= set(row.spans)


def test_contexts_find_unseen_identifiers(spark):
    # Made-up account lines: most hold a phone number, two an unknown format.
    texts = [f"é please call us {i}: my number +1 (555) 010-{1000 + i}" for i in range(8)]
    texts += ["é but my number 555-0199-x is new", "no context 555-0199-x here", "version two 20.04.1234 stays"]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[8])], "doc_id long, text string")
    added = {r.doc_id: [(s.start, s.rank, s.value) for s in r.spans if s not in r.matches] for r in with_personal_data(docs).collect()}
    assert added.pop(8) == [(16, 3, "555-0199-x")]
    assert added.pop(9) == [(11, 3, "555-0199-x")]
    assert not any(added.values())


def test_identifiers_are_marked_wherever_they_occur(spark):
    # Made-up account lines, as above.
    texts = [f"please call my number +1 (555) 010-{1000 + i}" for i in range(8)] + ["but my number 555-0199-x is new"]
    texts += ["555-0199-x", "Call 555-0199-x", "line 2: 555-0199-x or 555-0199-x"]
    found = with_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    starts = {r.doc_id: [s.start for s in r.spans if s.value == "555-0199-x"] for r in found}
    assert [starts[i] for i in range(8, 12)] == [[14], [0], [5], [8, 22]]


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_personal_data(docs).collect() == []
