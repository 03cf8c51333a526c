"""Token counts of whole documents.

Most words of a text are a vocabulary string as they stand. Before the job starts, every
vocabulary string is encoded once by itself; those that give a single token form the set
of whole tokens. A pre-token in this set counts as one without any merging, and only the
others are merged."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silicast.llm.bpe import WORD_TOKENIZER, MergeTable, chunks, merge_table, tokenizer_file
from silicast.llm.common import Memo, documents

CONTEXT_TOKENS = 2048


def whole_tokens(table: MergeTable) -> frozenset[str]:
    """Pre-tokens that the merges turn into one token: vocabulary strings that end a word
    and, encoded alone, give just their own id. (A string may be in the vocabulary and yet
    be out of reach of the merges.)"""
    ends = len(table.word_end)
    words = ((string[:-ends] if ends else string, number) for string, number in table.vocabulary.items()
             if string.endswith(table.word_end) and len(string) > ends)
    return frozenset(word for word, number in words if table.merge(word) == [number])


@lru_cache(maxsize=2)
def _chunk_counts(path: str) -> Memo:
    table = merge_table(path)
    whole = whole_tokens(table)
    merged = Memo(lambda word: len(table.merge(word)), limit=200_000)

    def count(chunk: str) -> int:
        if chunk in whole and chunk.isascii() and chunk.isalpha():
            return 1
        return sum(1 if piece in table.special else
                   sum(1 if x in whole else merged[x] for x in table.pre_tokens(piece))
                   for piece in table.pieces(chunk))

    return Memo(count, limit=600_000)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text; null and empty texts have none. Every
    row is counted, repeated ones too; a column named like the new one is replaced."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        memo = _chunk_counts(tokenizer_path)
        return pd.Series([sum(map(memo.__getitem__, chunks(value))) for value in texts], dtype="int64")

    return docs.withColumn(count, counted(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a context of 2,048 tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(WORD_TOKENIZER)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
