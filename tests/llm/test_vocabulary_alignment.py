"""Alignment of two tokenizers against a plain version. The texts are made up for the test."""

from collections import Counter
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from silicast.llm import vocabulary_alignment as alignment
from silicast.llm.bpe import tokenizer_file

TEXTS = [None, "", "  ", "The clown's  12 hats.\n\nNow", "no ▁ piece mark", "a\x1cb \x00c <0x0A> <unk>", "x<|endoftext|>Y <s>", "ΟΔΟΣ İ ŉ ﬁ é",
         "🙂👨‍👩‍👧 ñandú　x", "z" * 5_000, "word " * 4_000, " " * 6_000 + "gap", "twice", "twice", "unthinkable unthinkably thinkable"]


@cache
def _plain(texts):
    """Per text the rows of the result, from comparing all ends of tokens."""
    library = Tokenizer.from_file(tokenizer_file(alignment.BYTE_TOKENIZER))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_file(alignment.PIECE_TOKENIZER))
    letters = alignment.byte_letters()
    found, counts = [], Counter()
    for text in texts:
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[x] for x in library.id_to_token(i)) for i in a]
        b_bytes = [alignment.piece_bytes(pieces.id_to_piece(i)) for i in b]
        if b"".join(b_bytes) != b"".join(a_bytes) or b"".join(a_bytes) != f" {text}".encode():
            a, b = [], []
        ends = [{sum(map(len, side[:i + 1])): i for i in range(len(side))} if len(side) < 500 else _ends(side) for side in (a_bytes, b_bytes)]
        links = [(ends[0][end], ends[1][end]) for end in sorted(ends[0].keys() & ends[1].keys())] if a else []
        pairs = [(a[i], b[j]) for i, j in links]
        starts = [(-1, -1), *links]
        groups = ";".join(",".join(map(str, a[i + 1:k + 1])) + "|" + ",".join(map(str, b[j + 1:m + 1])) for (i, j), (k, m) in zip(starts, links))
        counts.update(pairs)
        found.append((len(a), len(b), pairs, groups))
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    return [(n_a, n_b, len(pairs), len(pairs), sum(counts[x] == best[x[1]] for x in pairs), sum(counts[x] for x in pairs), groups)
            for n_a, n_b, pairs, groups in found]


def _ends(side):
    at, ends = 0, {}
    for i, x in enumerate(side):
        at += len(x)
        ends[at] = i
    return ends


@pytest.mark.parametrize("limits", [{}, {"shard_pairs": 5, "shards_a_pass": 2}])
def test_alignment_equals_a_plain_one(spark, limits):
    docs = spark.createDataFrame([(i, text, "other") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string")
    a_path, b_path = (tokenizer_file(x) for x in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER))
    rows = sorted(map(tuple, alignment.align_vocabularies(docs, a_path, b_path, **limits).collect()))
    assert rows == [(i, *row) for i, row in enumerate(_plain(tuple(TEXTS)))]
    assert rows[4][1] == 0 < rows[3][1]


def test_alignment_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0
