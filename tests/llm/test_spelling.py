import random
import re
from collections import Counter

import numpy as np

from cardrisk.llm import spelling


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_groups(texts, least_chars=6, least_count=5):
    runs = re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts))
    counts = Counter(r.encode().lower().decode() for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= least_chars and n >= least_count}
    forms, near_counts = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        near_counts[word] = len(near)
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, near_counts[word], counts.get(forms.get(word))))
    return rows


def made_up_texts(words, seed):
    """Words with edits, some of them edited again, at falling frequencies."""
    rng = random.Random(seed)
    letters, texts = "abcdeÉé", [None, "", "x" * 50_000, "short Words, 12 ab3cdefgh"]
    for _ in range(words):
        word = "".join(rng.choices(letters, k=rng.randint(5, 9)))
        for times in (150, 30, 6, 5):
            texts += [" ".join([word.upper() if times == 6 else word] * times)]
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1 :]
    return texts


def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch):
    texts = made_up_texts(150, seed=1)
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    expected = expected_groups(texts)
    assert {tuple(r) for r in spelling.variant_groups(docs).collect()} == expected
    assert sum(r[1] is not None for r in expected) > 100 and sum(r[1] != r[2] and r[1] is not None for r in expected) > 20
    monkeypatch.setattr(spelling, "BLOCK", 2)
    monkeypatch.setattr(spelling, "ROWS_PER_TASK", 100)
    assert {tuple(r) for r in spelling.variant_groups(docs).collect()} == expected


def test_an_empty_table_has_no_words(spark):
    assert spelling.variant_groups(spark.createDataFrame([], "text string")).collect() == []


def test_single_edits_of_words_of_any_length():
    rng = random.Random(3)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 5))) for _ in range(40)]
    words = sorted(set(words))
    group = np.arange(len(words)) // 9
    found = {(words[i], words[j]) for i, j in zip(*spelling.single_edits(words, group), strict=True)}
    pairs = [(i, j) for j in range(len(words)) for i in range(j) if group[i] == group[j]]
    assert found == {(words[i], words[j]) for i, j in pairs if one_edit_apart(words[i], words[j])}
