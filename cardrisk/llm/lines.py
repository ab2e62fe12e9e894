"""Repeated and nearly repeated lines across documents, of which one occurrence stays.

Lines are normalised (lower case, words only), and equal ones count as one line from then
on. A distinct line of at least ``MIN_WORDS`` words gets a SimHash fingerprint of its
words, cut into ``BLOCKS`` blocks. Two lines link if their fingerprints agree in two
blocks, as all do that differ in at most ``BLOCKS - 2`` bits, and differ in at most
``FAR_BITS`` bits overall, and if their edit similarity is at least ``SIMILARITY``, which
counts inserted, deleted and replaced words. Of every connected group one occurrence stays.

Under two blocks only as many of the likely links are taken as connect the lines, so
a large group of near copies gives one link a line. Likely are those whose words may be
alike by the parity of their counts, since one edit changes at most two parities. Where such
a link turns out wrong, all others around it are tried, so no link is lost.

Blank lines stay. Documents stay, also when no line of theirs does; their text is then
empty. Null texts stay null. Rows with the same id count as one document, and rows
without id are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.graph import connected_groups
from cardrisk.llm.grams import SPREAD, distinct
from cardrisk.llm.words import slices, word_table
from cardrisk.session import fresh_dir, ship_package

#: Any two of six blocks have about 21 bits, which suits up to some 10^8 distinct lines.
BLOCKS = 6
EDGES = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
#: A key has the number of its block above this many bits.
KEY_BITS = 32
FAR_BITS = 12
#: Lines under one key that are all compared with each other.
FEW = 512
#: Under keys with more, so many lines of a group are compared with all others at once.
SAMPLE = 8
#: Keyed lines and pairs of them that a task looks at together.
BLOCK_LINES = 300_000
BLOCK_PAIRS = 1_000_000
SIMILARITY = 0.8
MIN_WORDS = 5
#: All characters of a line that are not part of its words.
NOT_WORDS = r"[^\p{L}\p{M}\p{N}]+"
#: What shows whether two lines may be alike before their words are read.
TRAIT_TYPES = "fingerprint long, parity long, more_parity long, length int"
TRAITS = [column.split()[0] for column in TRAIT_TYPES.split(", ")]
#: Bit i of a byte as a one in the i-th byte of a counter.
_SPREAD_BITS = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)


def _written(rows: DataFrame) -> DataFrame:
    """The rows as a compressed table in the shared folder. Joins know its size, so they
    send small tables around instead of shuffling the large side."""
    folder = fresh_dir(rows.sparkSession, "lines")
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of hashes that begins at ``starts``, the bits set in over half."""
    lengths = np.diff(starts, append=len(hashes))
    parts = -(-lengths // 255)
    first = np.cumsum(parts) - parts
    part_starts = np.repeat(starts, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    result = np.zeros((len(starts), 8), np.uint8)
    for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.add.reduceat(_SPREAD_BITS[values], part_starts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(counts.astype(np.int64), first)
        result[:, byte] = np.packbits(counts * 2 > lengths[:, None], axis=1, bitorder="little")[:, 0]
    return result.view(np.int64)[:, 0]


def line_prints(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For each line with words: its document, its number there, a hash of its normalised
    text, its fingerprint, a string of one character for each word, whether it has enough
    words for these, and the parities of the counts of its words, dealt to 128 bits."""
    lists = pc.split_pattern(texts, "\n")
    bounds = lists.offsets.to_numpy()
    table = word_table(lists.values)
    plain = pc.replace_substring_regex(pc.utf8_lower(table.words), NOT_WORDS, " ")
    plain = pc.utf8_trim_whitespace(plain).to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) if w else 0 for w in plain), np.uint64, len(plain))
    line = np.repeat(np.arange(len(table.bounds) - 1), np.diff(table.bounds))
    words = hashes[table.codes]
    line, words = line[words != 0], words[words != 0]
    if not len(line):
        none = np.zeros(0, np.int64)
        return none, none, none, none, pa.array([], pa.string()), none > 0, (none, none)
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    lengths = np.diff(starts, append=len(words))
    place = np.arange(len(words)) - np.repeat(starts, lengths)
    ordered = (words + place.astype(np.uint64)) * SPREAD
    ordered = (ordered ^ ordered >> np.uint64(29)) * SPREAD
    whole = np.add.reduceat(ordered, starts).view(np.int64)
    # The different words of each line, by their places among those of the slice.
    known = np.unique(hashes)
    once = distinct(line * len(known) + np.searchsorted(known, words))
    first = np.flatnonzero(np.diff(once // len(known), prepend=-1))
    prints = majority_bits(known[once % len(known)], first)
    # Words of the same mark have the same bit.
    bit = np.uint64(1) << (words & np.uint64(63))
    upper = (words & np.uint64(64)) > 0
    parity = tuple(np.bitwise_xor.reduceat(bit * half, starts).view(np.int64) for half in (upper, ~upper))
    marks = pa.array([chr(0x4E00 + h % 0x5000) for h in known.tolist()])
    edges = pa.array(np.append(starts, len(words)), pa.int32())
    marked = pc.binary_join(pa.ListArray.from_arrays(edges, marks.take(pa.array(np.searchsorted(known, words)))), "")
    document = np.searchsorted(bounds, line[starts], side="right") - 1
    return document, line[starts] - bounds[document], whole, prints, marked, lengths >= MIN_WORDS, parity


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, line, whole, words`` of all lines with words, and what ``TRAITS`` names; these
    and the words are null for lines with few words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                document, number, whole, prints, words, enough, parity = line_prints(batch.column(1).slice(a, b - a))
                ids = batch.column(0).slice(a, b - a).take(pa.array(document))
                traits = [pa.array(values, pa.int64(), mask=~enough) for values in (prints, *parity)]
                words = pc.if_else(pa.array(enough), words, None)
                columns = [ids, pa.array(number, pa.int64()), pa.array(whole), words, *traits, pc.utf8_length(words)]
                yield pa.record_batch(columns, ["doc", "line", "whole", "words", *TRAITS])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, line long, whole long, words string, {TRAIT_TYPES}")


def _keys() -> Column:
    """Each block but the last: its number and then its bits. Lines that agree in two blocks
    meet under the first of them, so a line is sent five times and not once for each two."""
    keys = []
    for i, (start, end) in enumerate(pairwise(EDGES[:-1])):
        bits = F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << (end - start)) - 1)
        keys.append(bits.bitwiseOR(F.lit(i << KEY_BITS)))
    return F.array(*keys)


def _in_two_blocks(rows: pa.Table) -> Iterator[pa.Table]:
    """For each later block, the lines in the order of their key and that block as the new key."""
    keys, prints = rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    for block in range(1, BLOCKS):
        at, width = np.flatnonzero(keys >> KEY_BITS < block), EDGES[block + 1] - EDGES[block]
        bits = prints[at] >> np.uint64(EDGES[block]) & np.uint64((1 << width) - 1)
        both = keys[at] << width | bits.astype(np.int64)
        order = np.argsort(both)
        if len(at):
            yield rows.drop_columns("key").take(pa.array(at[order])).append_column("key", pa.array(both[order]))


class KeyedLines:
    """Lines in the order of their keys. Lines of one key and different groups are compared."""

    def __init__(self, rows: pa.Table):
        self.whole, self.group = (rows[c].to_numpy() for c in ("whole", "group"))
        self.prints, *self.parity = (rows[c].to_numpy().view(np.uint64) for c in TRAITS[:3])
        self.length = rows["length"].to_numpy()
        keys = rows["key"].to_numpy()
        self.starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        self.sizes = np.diff(self.starts, append=len(keys))

    def likely(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether lines are close by fingerprint and may be alike by the parity of their words.
        A line needs at least one edit for each word that only it has."""
        edits = (np.maximum(self.length[a], self.length[b]) * round(1 - SIMILARITY, 3)).astype(np.int64)
        odd = np.abs(self.length[a] - self.length[b]).astype(np.int64)
        odd += sum(np.bitwise_count(p[a] ^ p[b]) for p in self.parity)
        far = np.bitwise_count(self.prints[a] ^ self.prints[b]) > FAR_BITS
        return ~far & (odd <= 2 * edits) & (self.group[a] != self.group[b])

    def pairs(self, most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All likely pairs under keys of at most ``most`` lines."""
        sizes = self.sizes if most is None else np.where(self.sizes <= most, self.sizes, 0)
        ends, at, step = np.repeat(self.starts + sizes, self.sizes), np.arange(len(self.whole)), 0
        found, n = [], 0
        while len(at):
            step += 1
            at = at[at + step < ends[at]]
            near = at[np.bitwise_count(self.prints[at] ^ self.prints[at + step]) <= FAR_BITS]
            near = near[self.likely(near, near + step)]
            found.append((near, near + step))
            n += len(near)
            if n >= BLOCK_PAIRS or not len(at):
                yield tuple(map(np.concatenate, zip(*found, strict=True)))
                found, n = [], 0

    def crowd(self, start: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Likely pairs that connect the lines of a key: those found are compared with the
        ones not yet found, until a group is complete and the next one starts."""
        left, found = np.arange(start, start + size), np.zeros(0, np.int64)
        while len(left):
            if not len(found):
                found, left = left[:1], left[1:]
            now, found = found[:SAMPLE], found[SAMPLE:]
            near = self.likely(now[:, None], left[None, :])
            hit = near.any(axis=0)
            if hit.any():
                yield now[near[:, hit].argmax(axis=0)], left[hit]
                found, left = np.concatenate([found, left[hit]]), left[~hit]

    def connecting(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Likely pairs that connect the same lines as all of them, at most one for each line."""
        group = np.arange(len(self.whole))
        for a, b in self.pairs(FEW):
            while len(a):
                x, y = group[a], group[b]
                apart = x != y
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                moved, first = np.unique(np.maximum(x, y), return_index=True)
                yield a[first], b[first]
                onto = np.arange(len(group))
                onto[moved] = np.minimum(x, y)[first]
                while (onto[onto] != onto).any():
                    onto = onto[onto]
                group = onto[group]
        for i in np.flatnonzero(self.sizes > FEW):
            yield from self.crowd(self.starts[i], self.sizes[i])


def _likely_links(lines: DataFrame, every: bool) -> DataFrame:
    """``a, b`` of lines under a common key that may be alike and are in different groups: every
    such pair, or as many as connect the lines. ``lines`` has ``whole, group`` and the traits."""

    def links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for keyed in map(KeyedLines, _in_two_blocks(rows)):
            for a, b in keyed.pairs() if every else keyed.connecting():
                yield pa.record_batch([pa.array(keyed.whole[a]), pa.array(keyed.whole[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, enough = [], 0, BLOCK_LINES
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= enough:
                rows = pa.Table.from_batches(held)
                keys = rows["key"].to_numpy()
                last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                if last:
                    yield from links(rows.slice(0, last))
                held, n = rows.slice(last).to_batches(), n - last
                enough = max(BLOCK_LINES, 2 * n)
        if n:
            yield from links(pa.Table.from_batches(held))

    ship_package(lines.sparkSession)
    keyed = lines.select(F.explode(_keys()).alias("key"), "whole", "group", *TRAITS)
    found = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")
    return _written(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _words(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``whole, words`` of the wanted lines, once each."""
    found = lines.select("whole", "words").join(wanted.distinct().toDF("whole"), "whole", "left_semi")
    return _written(found.groupBy("whole").agg(F.first("words").alias("words")))


def _alike(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose edit similarity is high enough."""
    words = _words(lines, pairs.select("a").union(pairs.select("b")))
    compared = pairs.join(words.toDF("a", "words"), "a").join(words.toDF("b", "other"), "b")
    limit = f"cast(greatest(length(words), length(other)) * {1 - SIMILARITY:.3f} as int)"
    fits = f"abs(length(words) - length(other)) <= {limit} and levenshtein(words, other, {limit}) >= 0"
    return _written(compared.where(fits).select("a", "b"))


def similar_lines(known: DataFrame, lines: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct lines, given as ``whole`` and their traits, that connect
    the same lines as all links between them do. ``lines`` has their ``words``, which are
    read for lines that are compared with others."""
    known = known.where("fingerprint is not null").select("whole", *TRAITS)
    likely = _likely_links(known.withColumn("group", F.col("whole")), every=False)
    links = _alike(likely, lines)
    if likely.join(links, ["a", "b"], "left_anti").isEmpty():
        return links
    # Around a link that turned out wrong, lines of different groups may have others.
    areas = connected_groups(likely).toDF("whole", "area")
    grouped = areas.join(connected_groups(links).toDF("whole", "group"), "whole", "left")
    grouped = _written(grouped.withColumn("group", F.coalesce("group", "whole")))
    torn = grouped.groupBy("area").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    torn = grouped.join(torn.where("least != most").select("area"), "area", "left_semi").drop("area")
    others = _likely_links(known.join(torn, "whole"), every=True).join(likely, ["a", "b"], "left_anti")
    return links.union(_alike(others, lines))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, lines``: the numbers (from 0) of each document's lines that repeat a line
    which stays elsewhere, or earlier in the same document."""
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    docs = docs.where("doc is not null and text is not null")
    lines = _written(_lines(docs))
    known = lines.groupBy("whole").agg(
        *(F.first(trait).alias(trait) for trait in TRAITS),
        F.min(F.struct("doc", "line")).alias("place"),
        F.count("*").alias("copies"),
    )
    known = _written(known)
    groups = connected_groups(similar_lines(known, lines))
    grouped = known.join(groups.toDF("whole", "group"), "whole", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "whole"))
    several = grouped.groupBy("group").agg(F.min("place").alias("kept"), F.sum("copies").alias("copies"))
    repeated = grouped.join(several.where("copies > 1").drop("copies"), "group").select("whole", "kept")
    gone = lines.join(repeated, "whole").where("doc != kept.doc or line != kept.line")
    return gone.groupBy("doc").agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None
) -> DataFrame:
    """``docs`` with one occurrence of each group of like lines left in the texts.
    ``removed`` names a column for the number of lines taken from each document."""
    gone = _written(repeated_lines(docs, doc_id, text)).toDF("_doc", "_gone")
    joined = docs.join(gone, F.col(doc_id) == F.col("_doc"), "left")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i.cast("long")))
    cleaned = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias(removed))
    return joined.select(*columns)
