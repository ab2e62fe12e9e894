"""Token counts of whole documents, for planning batches and context lengths.

Only lengths leave the Python workers, no token ids. Texts are taken in slices of bounded
bytes and cut at white space, which no token of the supported tokenizers crosses, so a
text of any length counts exactly and in bounded memory. Each distinct piece of a slice
is encoded once, in batches of about ``BATCH_BYTES``.

A null text counts as empty: no bytes and no tokens. The strings of special tokens count
as those tokens. A column that already has the name of the result is replaced.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardrisk.llm.words import by_slices, cuts, word_table
from cardrisk.session import ship_package

BATCH_BYTES = 1 << 18


@lru_cache(2)
def _tokenizer(definition: str) -> Tokenizer:
    # Spark runs a worker on each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(texts: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """The number of tokens of each text."""
    table = word_table(texts)
    lengths = np.zeros(len(table.words), np.int64)
    for a, b in cuts(pc.binary_length(table.words).to_numpy(), BATCH_BYTES):
        pieces = table.words.slice(a, b - a).to_pylist()
        lengths[a:b] = [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    upto = np.concatenate([[0], np.cumsum(lengths[table.codes])])
    return np.diff(upto[table.bounds])


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "n_tokens"
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text, without begin and end tokens.

    ``tokenizer_file`` is a file of the ``tokenizers`` library whose vocabulary drops white
    space; for any other tokenizer white space is no safe place to cut, which is an error.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    if len(_tokenizer(definition).encode("a \n a", add_special_tokens=False)) != 2:
        raise ValueError(f"{tokenizer_file} gives tokens for white space")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @by_slices
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, _tokenizer(shared.value)))

    def run(texts: pa.Array) -> pa.Array:
        return count(texts)

    ship_package(docs.sparkSession)
    return docs.withColumn(tokens, F.arrow_udf(run, "long")(F.col(text)))
