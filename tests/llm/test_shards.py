import random
import zlib
from collections import defaultdict

import pytest

from cardrisk.llm.shards import kd_shards

SCHEMA = "doc_id long, text string, source string, lang string, size string, shard int"


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_have_nearly_equal_bytes_and_gapless_slots(spark, shards):
    rng = random.Random(6)
    rows = [
        (i, "é" * rng.randrange(200), "hot" if i % 3 else f"s{i % 7}", rng.choice(["en", "de", None]), "x", 1)
        for i in range(6000)
    ]
    rows += [(7, None, None, None, None, None)] * 3 + [(None, "", "hot", "en", "x", 2), (9000, "w" * 3000, "hot", "en", "x", 3)]
    found = kd_shards(spark.createDataFrame(rows, SCHEMA), shards).collect()
    assert len(found) == len(rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 3100 + 0.02 * sum(sizes.values()) / shards
    texts = {r[0]: r[1] for r in rows}
    for r in found[:500]:
        if r.doc_id is not None and texts[r.doc_id] is not None:
            data = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))


def test_neighbouring_metadata_stays_together(spark):
    rows = [(i, "text", f"s{i % 2}", "en", None, None) for i in range(2000)]
    found = kd_shards(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert {(r.doc_id % 2, r.shard) for r in found} in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_an_empty_table(spark):
    assert kd_shards(spark.createDataFrame([], SCHEMA), 4).collect() == []
