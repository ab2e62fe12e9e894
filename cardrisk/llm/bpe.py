"""Byte-pair encoding and decoding of whole documents.

Words between white space never influence each other, so each distinct word of a batch
is encoded once. Frequent words of the corpus come from a memory-mapped lexicon
(:mod:`cardrisk.llm.lexicon`); every other word is merged exactly, all of a batch in step.

A null text counts as empty; an empty text has no tokens and decodes to "".
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardrisk.llm.lexicon import Lexicon, compile_lexicon
from cardrisk.llm.shared_files import share_file
from cardrisk.llm.words import by_slices, cuts, ranges, slices, word_table
from cardrisk.session import ship_package

#: A lexicon word occurs at least once in so many bytes of text, on average. All words of
#: the lexicon together are then no longer than this, whatever the corpus.
LEXICON_BYTES = 3_000_000
#: Characters on which the general-purpose pattern engine and the tokenizer's own agree.
PLAIN = re.compile("[!-~¡-ɏ]*")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordMerger:
    """Encodes words by the merge rules of a ``tokenizers`` file with word ends."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        # of the tokenizer only what prepares a text is needed, without a second vocabulary
        model, plain = parts["model"], {"type": "BPE", "vocab": {}, "merges": []}
        self.tokenizer = Tokenizer.from_str(json.dumps(parts | {"model": plain, "added_tokens": [], "post_processor": None}))
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.size = max(vocabulary.values()) + 1
        rules = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in rules])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in rules])
        self.inner = np.array([vocabulary[c] for c in byte_symbols()])
        self.last = np.array([vocabulary[c + end] for c in byte_symbols()])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(rf"\n|{split}")

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, joined, and how many each word has."""
        pieces: list[bytes] = []
        owner: list[int] = []
        fixed: list[tuple[int, int, int]] = []
        plain = [i for i, w in enumerate(words) if PLAIN.fullmatch(w) and "<|" not in w]
        at = 0
        for piece in self.pieces.findall("\n".join([words[i] for i in plain]).lower()):
            if piece == "\n":
                at += 1
            else:
                pieces.append(piece.encode())
                owner.append(plain[at])
        for i in sorted({*range(len(words))}.difference(plain)):
            for part in self.specials.split(words[i]):
                if part in self.special:
                    fixed.append((i, len(pieces), self.special[part]))
                    continue
                normal = self.tokenizer.normalizer.normalize_str(part)
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    pieces.append(normal_bytes(piece))
                    owner.append(i)
        ids, piece_of = self.merge(pieces)
        word_of = np.array(owner, np.int64)[piece_of]
        if fixed:
            where, before, value = np.array(fixed).T
            position = np.searchsorted(piece_of, before)
            ids, word_of = np.insert(ids, position, value), np.insert(word_of, position, where)
        order = np.argsort(word_of, kind="stable")
        return ids[order], np.bincount(word_of, minlength=len(words))

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and piece numbers. A step merges every occurrence of the best-ranked
        pair of each piece; no rule on a merged token ranks before the rule that made
        it, so the order of the steps is that of merging one pair at a time."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), lengths)
        ids = self.inner[data]
        ends = np.cumsum(lengths) - 1
        ids[ends] = self.last[data[ends]]
        none = len(self.ranks)
        done = []
        while len(ids):
            rank = np.full(len(ids), none)
            pair = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            known = (self.keys[at] == pair) & (piece[:-1] == piece[1:])
            rank[:-1][known] = self.ranks[at[known]]
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(ids))
            going = np.repeat(best < none, sizes)
            done.append((ids[~going], piece[~going]))
            join = (rank == np.repeat(best, sizes))[going]
            ids, piece, rank = ids[going], piece[going], rank[going]
            # In a run such as "aaa" every second pair overlaps the one before it.
            spot = np.arange(len(join))
            first = np.maximum.accumulate(np.where(join & ~np.roll(join, 1), spot, 0))
            join &= (spot - first) % 2 == 0
            ids[join] = self.merged[rank[join]]
            keep = ~np.roll(join, 1)
            ids, piece = ids[keep], piece[keep]
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids, piece = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(piece, kind="stable")
        return ids[order], piece[order]


@lru_cache(1)
def _byte_of() -> dict[str, int]:
    return {c: b for b, c in enumerate(byte_symbols())}


def normal_bytes(piece: str) -> bytes:
    """The bytes that a byte-level piece stands for."""
    return bytes(map(_byte_of().__getitem__, piece))


@lru_cache(2)
def _merger(definition: str) -> WordMerger:
    return WordMerger(definition)


@lru_cache(2)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def frequent_words(docs: DataFrame, per_bytes: int = LEXICON_BYTES, text: str = "text") -> DataFrame:
    """The words that occur at least once in ``per_bytes`` of text: ``word, count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for a, b in slices(texts):
                table = word_table(texts.slice(a, b - a))
                times = np.bincount(table.codes, minlength=len(table.words))
                yield pa.record_batch({"word": table.words, "count": times.astype(np.int64)})

    ship_package(docs.sparkSession)
    counts = docs.select(text).mapInArrow(count, "word string, count long")
    counts = counts.where("word != ''").groupBy("word").agg(F.sum("count").alias("count"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return counts.where(F.col("count") >= size / per_bytes)


def share_lexicon(docs: DataFrame, definition: str, text: str = "text") -> str:
    """Compile the lexicon of a corpus and give it to all executors, also those that
    join later. Only the frequent words pass through the driver. Returns its file name."""
    words = [r.word for r in frequent_words(docs, text=text).collect()]
    ids, lengths = _merger(definition).encode(words)
    entries = np.split(ids, np.cumsum(lengths)[:-1]) if words else []
    flat = compile_lexicon({w.encode(): e.tolist() for w, e in zip(words, entries, strict=True)})
    return share_file(docs.sparkSession, lambda file: np.save(file, flat), ".npy")


def _encoder(docs: DataFrame, tokenizer_file: str, text: str) -> Callable[[pa.Array], pa.Array]:
    """The function that turns texts into lists of ids, on executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    lexicon = share_lexicon(docs, definition, text=text)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @by_slices
    def encode_texts(texts: pa.Array) -> pa.Array:
        table, known = word_table(texts), _lexicon(lexicon)
        places = known.places(table.words)
        rare = np.flatnonzero(places < 0)
        frequent = np.flatnonzero(places >= 0)
        a, a_lengths = known.ids_of(places[frequent])
        b, b_lengths = _merger(shared.value).encode(table.words.take(pa.array(rare)).to_pylist())
        lengths, starts = np.zeros((2, len(places)), np.int64)
        lengths[frequent], lengths[rare] = a_lengths, b_lengths
        starts[frequent] = np.cumsum(a_lengths) - a_lengths
        starts[rare] = len(a) + np.cumsum(b_lengths) - b_lengths
        all_ids = np.concatenate([a, b]).astype(np.int32)
        per_word = lengths[table.codes]
        bounds = np.concatenate([[0], np.cumsum(per_word)])[table.bounds]
        values = all_ids[ranges(starts[table.codes], per_word)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))

    return encode_texts


def _decoder(docs: DataFrame, tokenizer_file: str) -> Callable[[pa.Array], pa.Array]:
    """The function that turns lists of ids into texts, on executors."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    shared = docs.sparkSession.sparkContext.broadcast(names)

    def decode_ids(lists: pa.Array) -> pa.Array:
        tokens = pa.array(shared.value)
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        parts = [pa.array([], pa.string())]
        for a, b in cuts(lengths, 1 << 20):
            bounds = np.concatenate([[0], np.cumsum(lengths[a:b])]).astype(np.int32)
            strings = tokens.take(lists.slice(a, b - a).flatten())
            parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), strings), " "))
        return pa.concat_arrays(parts)

    return decode_ids


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``."""
    encode_texts = _encoder(docs, tokenizer_file, text)

    def run(texts: pa.Array) -> pa.Array:
        return encode_texts(texts)

    return docs.withColumn(ids, F.arrow_udf(run, "array<int>")(F.col(text)))


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids stand for: the tokens, as the
    vocabulary writes them, with a space between them. Null ids decode to ""."""
    ship_package(docs.sparkSession)
    decode_ids = _decoder(docs, tokenizer_file)

    def run(lists: pa.Array) -> pa.Array:
        return decode_ids(lists)

    return docs.withColumn(text, F.arrow_udf(run, "string")(F.col(ids)))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with a struct of the ``ids`` of each text and the ``decoded`` ids. Both
    come from one Python worker, so the ids don't travel back for decoding."""
    encode_texts, decode_ids = _encoder(docs, tokenizer_file, text), _decoder(docs, tokenizer_file)

    @by_slices
    def both(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts)
        return pa.StructArray.from_arrays([ids, decode_ids(ids)], names=["ids", "decoded"])

    def run(texts: pa.Array) -> pa.Array:
        return both(texts)

    return docs.withColumn(tokens, F.arrow_udf(run, "ids array<int>, decoded string")(F.col(text)))
