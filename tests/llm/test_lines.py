import random

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm import lines

SCHEMA = "doc_id long, text string, line string, key int"


def cleaned(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], SCHEMA)
    result = lines.without_repeated_lines(docs, **options)
    assert result.columns[:4] == docs.columns
    return {r.doc_id: r for r in result.collect()}


def test_one_occurrence_of_equal_and_similar_lines_stays(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]

    def line():
        return " ".join(rng.choices(words, k=60))

    shared, own = line(), [line() for _ in range(40)]
    near = shared + " x"
    texts = [f"{own[i]}\n \nShort line.\n{shared.upper() if i % 2 else shared}" for i in range(30)]
    texts += [f"{near}\n{own[30]}", None, "", f"{own[31]}\n\n{own[31]}!\nend", "w " * 40_000]
    found = cleaned(spark, texts, removed="gone")
    assert found[0].text == texts[0] and found[0].gone == 0
    for i in range(1, 30):
        assert found[i].text == f"{own[i]}\n " and found[i].gone == 2
    assert found[30].text == own[30]
    assert found[31].text is None and found[32].text == ""
    assert found[33].text == f"{own[31]}\n\nend"
    assert found[34].text == texts[34]


def edit_similarity(a, b):
    row = np.arange(len(b) + 1)
    for i, x in enumerate(a):
        step = np.minimum(row[1:] + 1, row[:-1] + np.array([x != y for y in b], int))
        row = np.concatenate([[i + 1], step])
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return 1 - row[-1] / max(len(a), len(b))


def expected_lines(texts):
    """The first of each group of lines that all pairs with two equal blocks link."""
    _, _, _, prints, *_ = lines.line_prints(pa.array(texts))
    edges = [64 * i // 6 for i in range(7)]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for j, b in enumerate(prints.tolist()):
        for i, a in enumerate(prints.tolist()[:j]):
            equal = sum(((a ^ b) >> s) % (1 << (e - s)) == 0 for s, e in zip(edges, edges[1:], strict=False))
            if equal >= 2 and ((a ^ b) & (1 << 64) - 1).bit_count() <= 12 and root(i) != root(j):
                if edit_similarity(texts[i].split(), texts[j].split()) >= 0.8:
                    parent[max(root(i), root(j))] = min(root(i), root(j))
    return [t for i, t in enumerate(texts) if root(i) == i]


def edited_lines(seed):
    """Made-up lines: groups of near copies, some of them chains of ever more edits."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(500)]
    texts = []
    for size in (1, 1, 1, 2, 2, 3, 5, 60, 90):
        for chain in (False, True):
            line = rng.choices(words, k=rng.randint(12, 60))
            for _ in range(size):
                copy = list(line)
                copy[rng.randrange(len(copy))] = rng.choice(words)
                line = copy if chain else line
                texts.append(" ".join(copy))
    return list(dict.fromkeys(texts))


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = edited_lines(seed=8)
    expected = expected_lines(texts)
    assert len(expected) < len(texts) / 3
    assert {r.text for r in cleaned(spark, texts).values() if r.text} == set(expected)
    monkeypatch.setattr(lines, "FEW", 1)
    monkeypatch.setattr(lines, "SAMPLE", 1)
    assert {r.text for r in cleaned(spark, texts).values() if r.text} == set(expected)


def test_thousands_of_near_copies_leave_one(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("klmnopqrst", k=7)) for _ in range(160)]
    texts = []
    for _ in range(3000):
        copy = list(words)
        copy[rng.randrange(160)] += "e"
        texts.append(" ".join(copy))
    assert [r.text for r in cleaned(spark, texts).values() if r.text] == texts[:1]


@pytest.mark.parametrize("few", [1, 512])
def test_a_key_gives_at_most_one_link_a_line(monkeypatch, few):
    monkeypatch.setattr(lines, "FEW", few)
    _, _, whole, prints, _, _, parity = lines.line_prints(pa.array(edited_lines(seed=5)))
    columns = {"key": np.zeros(len(whole), int), "whole": whole, "group": whole}
    columns |= dict(zip(lines.TRAITS, [prints, *parity, np.full(len(whole), 40)], strict=True))
    keyed = lines.KeyedLines(pa.table(columns))

    def groups(links):
        group = np.arange(len(whole))
        for a, b in links:
            group[group == group[b]] = group[a]
        return len(set(group.tolist()))

    links, every = ([tuple(x) for part in parts for x in zip(*part, strict=True)] for parts in (keyed.connecting(), keyed.pairs()))
    assert len(links) < len(whole) < len(every)
    assert groups(links) == groups(every)


def test_lines_of_the_same_words_in_another_order_stay(spark):
    text = "one two three four five six seven eight nine ten"
    other = " ".join(reversed(text.split()))
    assert [r.text for r in cleaned(spark, [text, other]).values()] == [text, other]


def test_rows_without_id_and_empty_tables(spark):
    line = "this line has more than five words"
    docs = spark.createDataFrame([(None, line), (1, line), (None, line), (2, line)], "doc_id long, text string")
    texts = [r.text for r in lines.without_repeated_lines(docs).collect()]
    assert sorted(texts) == ["", line, line, line]
    assert lines.without_repeated_lines(docs.limit(0)).collect() == []


def test_majority_of_long_and_short_runs():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    starts = np.array([0, 1, 3, 300, 555, 2000])
    found = lines.majority_bits(hashes, starts).view(np.uint64)
    for value, run in zip(found.tolist(), np.split(hashes, starts[1:]), strict=True):
        bits = [sum(h >> b & 1 for h in run.tolist()) * 2 > len(run) for b in range(64)]
        assert value == sum(1 << b for b in range(64) if bits[b])
