import random
import re

import pytest

from cardrisk.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def by_brute_force(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, content in items:
        pattern = plain_words(content)
        size = min(window, len(pattern))
        for start in range(len(pattern) - size + 1 if pattern else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == pattern[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("block_words", [200_000, 30])
def test_passages_equal_those_of_a_brute_force_search(spark, monkeypatch, block_words):
    monkeypatch.setattr("cardrisk.llm.decontamination.BLOCK_WORDS", block_words)
    rng = random.Random(5)
    vocabulary = ["a", "B", "c", "dé", "e5", "É", "x"]

    def text(size):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n"]) for _ in range(size))

    items = [(i, text(rng.randrange(4, 14))) for i in range(30)]
    items += [(30, "Solo"), (31, None), (32, ""), (33, "a! b?"), (None, "nameless item"), items[0], items[0]]
    texts = [text(rng.randrange(0, 60)) for _ in range(60)]
    texts += [items[i][1].upper() + " tail" for i in range(12)]
    texts += [None, "", "...", "solo", "x nameless ITEM", "y " * 30_000 + items[3][1], texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    for row in found:
        size, hit, ids = by_brute_force(texts[row.doc_id], items, 5)
        covered = sum(s.end - s.start for s in row.found.spans)
        assert (row.found.n_words, covered, row.found["items"]) == (size, hit, ids)
        assert row.item_id == "w"
    assert len(found) == len(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, nothing).first().found.spans == []
    assert find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
