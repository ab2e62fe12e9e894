import os

import pytest
from tokenizers import Tokenizer

from cardrisk.llm import queries, token_counts

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one",
    " Hello  World's\x1c \x85 ",
    "<|endoftext|>x<|startoftext|> <|x",
    "aaaa " * 30_000 + "b" * 40_000,
    "ΑΣ é ① ²3 日本語 😀 é ́x",
]


def test_counts_are_those_of_the_library(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, words string")
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    counted = token_counts.with_token_counts(docs, queries.tokenizer_file())
    assert counted.columns == ["doc_id", "text", "words", "n_tokens"]
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS]
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == expected
    assert token_counts.with_token_counts(docs.limit(0), queries.tokenizer_file()).collect() == []


def test_every_document_is_counted(spark, small):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    texts = {r.doc_id: r.text or "" for r in queries.read(spark, small, "documents").collect()}
    found = {r.doc_id: r for r in queries.document_token_counts(spark, small).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert tuple(found[doc_id]) == (doc_id, len(text.encode()), n, n > 2048)


def test_a_tokenizer_that_keeps_white_space_is_refused(spark):
    path = os.path.join(os.path.dirname(queries.tokenizer_file()), "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        token_counts.with_token_counts(spark.createDataFrame([("a",)], "text string"), path)
