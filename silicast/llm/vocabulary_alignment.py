"""Aligns the tokens of two tokenizers over all documents.

Both tokenizers cut the same bytes: a blank and the text. Where a token of each ends at the same
byte, the two are linked, and the tokens between two such places form a group. How often two ids
are linked is counted over all documents: the distinct pairs of ids are dealt to shards, and a
minimal perfect hash numbers the pairs of a shard without gaps. Counts are then plain vectors in
the order of these numbers, summed as a tree. A second pass aligns the documents again and looks
the counts up; the pair stored under a number must be the one that was asked for."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from silicast.llm.bpe import tokenizer_file
from silicast.llm.common import documents, written
from silicast.llm.id_store import BYTE_TOKENIZER, PerfectHash

PIECE_TOKENIZER = "piece_bpe_32k.model"

#: Distinct pairs of ids in a shard on average, and shards that a pass over the documents looks up.
SHARD_PAIRS, SHARDS_A_PASS = 1 << 16, 32
#: Branches of the tree that sums the counts of a shard.
BRANCHES = 16
#: Documents that are aligned in one go.
SLICE = 500

#: How the byte-level tokenizer cuts texts before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that is too long for this pattern in tiktoken; the slower tokenizers library takes such texts.
LONG_GAP = re.compile(r"\s{5000}")
BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for
    themselves, the others are written as letters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if BYTE_PIECE.fullmatch(piece) else piece.replace("▁", " ").encode()


class Aligned(NamedTuple):
    """Links of a run of documents: positions of the linked tokens on both sides, the pair of
    ids of each link, and where the links of each document begin and end."""
    a_at: np.ndarray
    b_at: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray


class Vocabularies:
    """A byte-level tokenizer (a) and a sentencepiece model (b) with the bytes of their tokens."""

    def __init__(self, a_path: str, b_path: str):
        with open(a_path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec["added_tokens"]}
        letters = byte_letters()
        entries = {number: bytes(map(letters.__getitem__, entry)) for entry, number in spec["model"]["vocab"].items() if entry not in special}
        self.a_path = a_path
        # Ids ascend in the order of the merges, so they serve as ranks.
        self.a = tiktoken.Encoding(a_path, pat_str=PRE_TOKEN, mergeable_ranks={entry: number for number, entry in entries.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a_bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        largest = max(len(self.a_bytes), len(self.b_bytes))
        self.stored = "<u2" if largest <= 1 << 16 else "<u4"
        self.listed = {mark: np.array([f"{i}{mark}" for i in range(largest)], dtype=object) for mark in ",|;"}

    def encode_a(self, text: str) -> list[int]:
        if not LONG_GAP.search(text):
            return self.a.encode_ordinary(text)
        library = Tokenizer.from_file(self.a_path)
        library.encode_special_tokens = True
        library.no_truncation()
        return library.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids of a text on both sides; none if there is no text or either side loses bytes."""
        if not text:
            return b"", b""
        a, b = self.encode_a(" " + text), self.b.encode(text)
        whole = b" " + text.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole or b"".join(map(self.a_bytes.__getitem__, a)) != whole:
            return b"", b""
        return np.array(a, dtype=self.stored).tobytes(), np.array(b, dtype=self.stored).tobytes()

    def ids(self, column: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several documents in a row, and where each document begins and ends."""
        ids = np.frombuffer(b"".join(column), dtype=self.stored).astype(np.int64)
        return ids, np.cumsum([0, *map(len, column)]) // np.dtype(self.stored).itemsize

    def align(self, a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray) -> Aligned:
        """Documents have as many bytes on both sides, so ends can be compared along all of them."""
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        at = np.searchsorted(a_ends, b_ends)
        b_at = np.flatnonzero(a_ends[at] == b_ends) if len(a) else at
        a_at = at[b_at]
        return Aligned(a_at, b_at, a[a_at] << 32 | b[b_at], np.searchsorted(a_at, a_bounds))

    def group_texts(self, a: np.ndarray, b: np.ndarray, bounds: np.ndarray, found: Aligned) -> list[str]:
        """For each document its groups as text: a1,a2|b1;a3|b2,b3."""
        a_last, b_last = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        a_last[found.a_at], b_last[found.b_at] = True, True
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        # Ids stand behind all of the groups before theirs; those of b also behind a's in their own group.
        words = np.empty(len(a) + len(b), dtype=object)
        words[np.arange(len(a)) + np.append(0, found.b_at + 1)[a_group]] = np.where(a_last, self.listed["|"][a], self.listed[","][a])
        words[np.arange(len(b)) + (found.a_at + 1)[b_group]] = np.where(b_last, self.listed[";"][b], self.listed[","][b])
        return ["".join(words[start:end])[:-1] for start, end in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def vocabularies(a_path: str, b_path: str) -> Vocabularies:
    """Both tokenizers, loaded once in each Python process."""
    return Vocabularies(a_path, b_path)


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.iloc[at:at + SLICE]


def _hashes(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = pairs.astype(np.uint64)
    with np.errstate(over="ignore"):
        return low, low * np.uint64(0x9E3779B97F4A7C15)


class Shard:
    """The counts of the pairs of one shard, and the highest count of each id of b."""

    def __init__(self, row: Row):
        bits = np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), count=sum(row.sizes)).astype(bool)
        self.hashed = PerfectHash(np.split(bits, np.cumsum(row.sizes)[:-1]))
        self.pairs, self.counts = np.frombuffer(row.pairs, dtype=np.int64), np.frombuffer(row.counts, dtype=np.int64)
        ids = self.pairs & 0xFFFFFFFF
        highest = np.zeros(ids.max() + 1, dtype=np.int64)
        np.maximum.at(highest, ids, self.counts)
        self.best = self.counts == highest[ids]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = self.hashed.number(*_hashes(pairs))
        if not np.array_equal(self.pairs[number], pairs):
            raise ValueError("a pair of ids is missing from the counts")
        return self.counts[number], self.best[number]


def pair_counts(tokens: DataFrame, a_path: str, b_path: str, shard_pairs: int = SHARD_PAIRS) -> tuple[DataFrame, int]:
    """How often each pair of ids is linked in ``tokens`` (a and b): a row for each shard with
    its perfect hash (sizes, bits), pairs and counts; and the number of shards.

    All pairs of one id of b lie in one shard, by the remainder of the id."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabularies(a_path, b_path)
        for batch in slices(batches):
            (a, bounds), (b, _) = known.ids(batch["a"]), known.ids(batch["b"])
            pairs, counts = np.unique(known.align(a, b, bounds).pairs, return_counts=True)
            yield pd.DataFrame({"pair": pairs, "count": counts})

    def number(group: pd.DataFrame) -> pd.DataFrame:
        pairs = group["pair"].to_numpy()
        hashed = PerfectHash.build(*_hashes(pairs))
        order = np.argsort(hashed.number(*_hashes(pairs)))
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "sizes": [[len(x) for x in hashed.levels]],
                             "bits": [np.packbits(np.concatenate(hashed.levels)).tobytes()], "pairs": [pairs[order].tobytes()]})

    def vector(group: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
        row = next(hashes.itertuples())
        bits = np.unpackbits(np.frombuffer(row.bits, dtype=np.uint8), count=int(sum(row.sizes))).astype(bool)
        counts = np.zeros(len(row.pairs) // 8, dtype=np.int64)
        if len(group):
            at = PerfectHash(np.split(bits, np.cumsum(row.sizes)[:-1])).number(*_hashes(group["pair"].to_numpy()))
            counts[at] = group["count"]
        return pd.DataFrame({"shard": [row.shard], "counts": [counts.tobytes()]})

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, dtype=np.int64) for x in group["counts"])
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "counts": [total.tobytes()]})

    partial = written(tokens.select("a", "b").mapInPandas(linked, "pair long, count long").withColumn("branch", F.spark_partition_id() % BRANCHES)
                      .groupBy("pair", "branch").agg(F.sum("count").alias("count")), "pair-counts")
    shards = partial.select("pair").distinct().count() // shard_pairs + 1
    partial = partial.withColumn("shard", (F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)) % shards).cast("int"))
    hashes = written(partial.select("pair", "shard").distinct().groupBy("shard")
                     .applyInPandas(number, "shard int, sizes array<int>, bits binary, pairs binary"), "pair-numbers")
    branches = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))))
    vectors = (partial.groupBy("shard", "branch").cogroup(branches.groupBy("shard", "branch"))
               .applyInPandas(vector, "shard int, counts binary").groupBy("shard").applyInPandas(summed, "shard int, counts binary"))
    return written(hashes.join(vectors, "shard"), "pair-index"), shards


def align_vocabularies(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text",
                       shard_pairs: int = SHARD_PAIRS, shards_a_pass: int = SHARDS_A_PASS) -> DataFrame:
    """Per row of ``docs``: key, the numbers of tokens, n_a and n_b, of groups, n_groups, and of
    links, n_links; n_best, the links whose pair is the commonest one of its id of b, ties
    included; count_sum, how often the pairs of its links occur in all documents; and groups.

    Texts that are null or empty, or that a tokenizer does not give back byte by byte, have no
    tokens. Rows that repeat count each. More distinct pairs than ``shards_a_pass`` shards hold
    are looked up in further passes over the stored ids. Other columns are not returned."""
    kind = docs.schema[key].dataType.simpleString()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabularies(a_path, b_path)
        for batch in slices(batches):
            sides = list(map(known.encode, batch["text"]))
            yield pd.DataFrame({"key": batch["key"], "a": [a for a, _ in sides], "b": [b for _, b in sides], "n_best": 0, "count_sum": 0})

    columns = f"key {kind}, a binary, b binary, n_best long, count_sum long"
    tokens = written(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(encoded, columns), "token-ids")
    index, shards = pair_counts(tokens, a_path, b_path, shard_pairs)

    def looked_up(first: int, last: bool):
        rows = docs.sparkSession.sparkContext.broadcast(index.where(F.col("shard").between(first, first + shards_a_pass - 1)).collect())

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, held = vocabularies(a_path, b_path), {row.shard: Shard(row) for row in rows.value}
            for batch in slices(batches):
                (a, a_bounds), (b, b_bounds) = known.ids(batch["a"]), known.ids(batch["b"])
                found = known.align(a, b, a_bounds)
                counts, best = np.zeros((2, len(found.pairs) + 1), dtype=np.int64)
                shard_of = (found.pairs & 0xFFFFFFFF) % shards
                for shard, content in held.items():
                    at = np.flatnonzero(shard_of == shard)
                    counts[at + 1], best[at + 1] = content.look_up(found.pairs[at])
                sums = {name: batch[name].to_numpy() + np.diff(np.cumsum(values)[found.bounds]) for name, values in (("n_best", best), ("count_sum", counts))}
                if not last:
                    yield batch.assign(**sums)
                    continue
                links = np.diff(found.bounds)
                yield pd.DataFrame({"key": batch["key"], "n_a": np.diff(a_bounds), "n_b": np.diff(b_bounds), "n_groups": links, "n_links": links}
                                   | sums | {"groups": known.group_texts(a, b, a_bounds + b_bounds, found)})

        return read

    for first in range(0, shards - shards_a_pass, shards_a_pass):
        tokens = written(tokens.mapInPandas(looked_up(first, False), columns), "token-ids")
    rest = (shards - 1) // shards_a_pass * shards_a_pass
    return tokens.mapInPandas(looked_up(rest, True), f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                              "count_sum long, groups string").withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens, groups and links of both tokenizers, how common the links are, and a digest of the groups."""
    found = align_vocabularies(documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
