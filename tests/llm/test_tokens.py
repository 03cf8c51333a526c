"""Token ids, counts and stores against the tokenizers library. The odd texts are made up for the test."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silicast.llm import bpe, id_store, token_counts
from silicast.llm.common import fresh_folder

TEXTS = [None, "", "   ", "The clown's 12 hats.\n\nNow  two   spaces ", "a\x1cb c", "x<|endoftext|>Y <|startoftext|>",
         "ΟΔΟΣ İstanbul ŉ ﬁ é", "🙂👨‍👩‍👧 ñandú　x", "z" * 5_000, "word " * 4_000, "twice", "twice"]


def _docs(spark, texts=TEXTS):
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoding_and_decoding_equal_the_library(spark):
    path = bpe.tokenizer_file(bpe.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    rows = bpe.encode_and_decode(_docs(spark), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected and row.decoded == library.decode(expected, skip_special_tokens=False)
    counts = token_counts.count_tokens(_docs(spark), path).collect()
    assert all(c.n_tokens == len(r.ids) and c.ids == "kept" for c, r in zip(counts, rows))
    assert bpe.encode_and_decode(_docs(spark, []), path).count() == 0


def test_whole_tokens_are_single_tokens():
    path = bpe.tokenizer_file(bpe.WORD_TOKENIZER)
    whole = token_counts.whole_tokens(bpe.merge_table(path))
    assert "the" in whole and "thanedble" not in whole and len(whole) > 20_000


def test_stored_ids_come_back_by_key(spark):
    path = bpe.tokenizer_file(id_store.BYTE_TOKENIZER)
    library = Tokenizer.from_file(path)
    docs = _docs(spark).union(_docs(spark, ["repeated key"])).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    folder = fresh_folder(spark, "store")
    entries = id_store.write_ids(docs, folder, path).cache()
    unknown = spark.createDataFrame([(999, 0)], "key long, copy long")
    back = id_store.read_ids(entries.select("key", "copy").union(unknown), folder).orderBy("start").collect()
    assert len(back) == len(TEXTS) + 1 and {(r.key, r.copy) for r in back} >= {(None, 0), (0, 0), (0, 1)}
    at = 0
    for row in back:
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert row.start == at and ids[-1] == id_store.END_ID
        at += len(ids)
        if row.key not in (None, 0):
            assert ids[:-1].tolist() == library.encode(TEXTS[row.key] or "", add_special_tokens=False).ids
    assert os.environ["TOKENIZER_DIR"] in path


def test_pieces_encode_like_whole_texts():
    path = bpe.tokenizer_file(id_store.BYTE_TOKENIZER)
    texts = [*TEXTS, "a  \n b", "a\x1c b ", "x \x1cy.,  ", "it's. 's.'s  \t\tZ", "é.é ñ!?", "\u3000a\u3000 b  c\x85 d", " ", "\n\na\n b\r\n c"]
    for text, ids in zip(texts, id_store.encode(texts, path, "<u2")):
        assert np.frombuffer(ids, "<u2").tolist() == Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_perfect_hash_numbers_every_key_once():
    random = np.random.default_rng(1)
    low, high = random.integers(0, 2 ** 63, (2, 5_000)).astype(np.uint64)
    assert sorted(id_store.PerfectHash.build(low, high).number(low, high)) == list(range(5_000))
