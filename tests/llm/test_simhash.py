import random
from collections import defaultdict

import pytest
import xxhash

from cardrisk.llm import graph, simhash
from cardrisk.llm.graph import connected_groups


def smallest_reachable(nodes, links):
    around = defaultdict(set)
    for a, b in links:
        around[a].add(b)
        around[b].add(a)
    group = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in group:
                group[node] = start
                todo += around[node]
    return group


@pytest.mark.parametrize("task_links", [50, 1_000_000])
def test_groups_of_chains_stars_and_cycles(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)]
    links += [(1, 2), (2, 3), (3, 1), (5, 5), (2, 1)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)]
    rng.shuffle(links)
    expected = smallest_reachable({n for link in links if link[0] != link[1] for n in link}, links)
    expected = {n: g for n, g in expected.items() if n != g}
    found = connected_groups(spark.createDataFrame(links, "x long, y long"))
    assert {r.node: r.group for r in found.collect()} == expected


def test_a_fingerprint_is_the_majority_of_its_shingles():
    text = "One  two\tthree One two THREE É"
    words = ["one", "two", "three", "one", "two", "three", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.text_fingerprint(text.encode()) % (1 << 64) == expected
    assert simhash.text_fingerprint(b"Two words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(b" \n") == 0


@pytest.mark.parametrize("crowd", [32, 1])
def test_links_join_exactly_the_fingerprints_within_two_bits(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
    values = sorted(values)
    near = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 2]
    nodes = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = simhash.linked_fingerprints(spark.createDataFrame(nodes, "node long, fingerprint long")).collect()
    assert smallest_reachable(range(len(values)), links) == smallest_reachable(range(len(values)), near)
    assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)


def test_every_document_gets_a_group(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(9, text), (4, text.upper()), (5, None), (6, ""), (7, " "), (8, "other"), (3, "long " * 50_000)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, node int, value int")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {9: 4, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 3: 3}
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
