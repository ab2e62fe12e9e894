import hashlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardrisk.llm import bpe, queries
from cardrisk.llm.lexicon import Lexicon, compile_lexicon

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    " Hello  World's\x1c \x85 ",
    "<|endoftext|>x<|startoftext|> <|x",
    "aaaa " * 3000 + "b" * 4000,
    "ΑΣ é ① ²3 日本語 😀",
    "one",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


def test_whole_texts_encode_and_decode_as_the_library_does(spark, tokenizer):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    encoded = bpe.decode(bpe.encode(docs, queries.tokenizer_file()), queries.tokenizer_file())
    found = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert found[i].word == "kept"


def test_an_empty_table_encodes_to_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, queries.tokenizer_file()).collect() == []


@cache
def both() -> tuple[Tokenizer, bpe.WordMerger]:
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        return Tokenizer.from_file(queries.tokenizer_file()), bpe.WordMerger(file.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(min_size=1), min_size=1))
def test_rare_words_merge_exactly(texts):
    tokenizer, merger = both()
    words = [w for t in texts for w in t.split()] or ["a"]
    ids, lengths = merger.encode(words)
    expected = [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert lengths.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_the_lexicon_shares_endings_and_knows_only_its_words():
    entries = {b"singing": [1], b"ringing": [2, 3], b"ring": [4], b"s": []}
    flat = compile_lexicon(entries)
    lexicon = Lexicon(flat)
    places = lexicon.places(pa.array(["ring", "s", "ringing", "singing", "sing", "x", "", "singings"]))
    assert (places[4:] == -1).all()
    ids, lengths = lexicon.ids_of(places[:4])
    assert ids.tolist() == [4, 2, 3, 1] and lengths.tolist() == [1, 0, 2, 1]
    assert len(lexicon.keys) < sum(map(len, entries))


def test_digests_cover_every_document(spark, small, tokenizer):
    docs = queries.read(spark, small, "documents").collect()
    found = {r.doc_id: r for r in queries.encode_and_decode(spark, small).collect()}
    assert len(found) == len(docs)
    for doc in docs:
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (found[doc.doc_id].n_tokens, found[doc.doc_id].ids_sha256) == (len(ids), digest)


def test_workers_hold_the_vocabulary_once():
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        merger = bpe.WordMerger(file.read())
    assert merger.tokenizer.get_vocab_size() == 0
