"""Token ids of all documents in binary shards, with an index for access by key.

Documents are dealt to shards by ranges of their key and written in key order. A shard is
nothing but the ids, little-endian unsigned integers of two or four bytes, each document
closed by an end id. The index is dealt to buckets by a hash of the key. In each bucket a minimal perfect
hash gives every key a slot of its own; the slot holds the shard, position and length of the
document and a fingerprint that tells a stored key from a foreign one. A lookup reads one
slot and one piece of one shard, however many documents there are."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from silicast.llm.bpe import tokenizer_file
from silicast.llm.common import Memo, documents, fresh_folder, written

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
KEYS_PER_BUCKET = 50_000
#: Bits for each key still without a slot, at each level of the hash.
SPARSITY = 2
#: Rows that a task encodes or reads back at a time.
ROWS_AT_ONCE = 500
#: Where byte-level tokenizers always cut: before the last blank in front of a word, and between a letter and a stop.
CUT = re.compile(r"(?=[ \n\t]\S)|(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,;:!?])")


def id_type(tokenizer: Tokenizer) -> str:
    """Ids are stored in two bytes each if the vocabulary allows it, else in four."""
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def encoder(path: str) -> Tokenizer:
    """The tokenizer of a file, for whole texts, loaded once in each Python process."""
    # A task has one core; threads of the library's own would only take time from other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _known_pieces(path: str) -> Memo:
    """Ids of the pieces met lately. ``encode`` fills them in."""
    return Memo(lambda piece: encode([piece], path, id_type(encoder(path)))[0], limit=250_000)


def encode(texts: list[str | None], tokenizer_path: str, kind: str) -> list[bytes]:
    """Ids of whole texts, little-endian. Most pieces of a text recur, so the tokenizer gets all
    pieces of ``texts`` that are new in one call."""
    known = _known_pieces(tokenizer_path)
    cut = [CUT.split(text) if text else [] for text in texts]
    found = {piece: known.recent(piece) for piece in set().union(*cut)}
    new = [piece for piece, ids in found.items() if ids is None]
    for start in range(0, len(new), 10_000):
        part = new[start:start + 10_000]
        for piece, coded in zip(part, encoder(tokenizer_path).encode_batch_fast(part, add_special_tokens=False)):
            found[piece] = ids = np.array(coded.ids, dtype=kind).tobytes()
            known.keep(piece, ids)
    return [b"".join(map(found.__getitem__, pieces)) for pieces in cut]


def _slots(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (low + np.uint64(level) * (high | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct keys from 0 to n-1. At each level the keys without a slot are hashed
    to a bit field; those alone on their bit keep it, the others go on to the next level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, total = [], 0
        for bits in levels:
            self.ranks.append(total + np.cumsum(bits) - bits)
            total += int(bits.sum())

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray) -> PerfectHash:
        levels = []
        while len(low):
            size = SPARSITY * len(low) + 1
            at = _slots(low, high, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = ~alone[at]
            low, high = low[left], high[left]
        return cls(levels)

    def number(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that were not built in."""
        found = np.full(len(low), -1, dtype=np.int64)
        open_ = np.arange(len(low))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _slots(low[open_], high[open_], level, len(bits))
            hit = bits[at]
            found[open_[hit]] = ranks[at[hit]]
            open_ = open_[~hit]
        return found


def _write(path: str, content: bytes) -> None:
    system, at = fs.FileSystem.from_uri(path)
    with system.open_output_stream(at) as file:
        file.write(content)


def _read(path: str) -> bytes:
    system, at = fs.FileSystem.from_uri(path)
    with system.open_input_stream(at) as file:
        return file.read()


def _hashed(keys: DataFrame, buckets: int) -> DataFrame:
    """Two hashes of key and copy, and the bucket that they fall into."""
    parts = [F.coalesce(F.col("key").cast("string"), F.lit("")), F.col("copy")]
    return (keys.withColumns({"low": F.xxhash64(*parts), "high": F.xxhash64(F.lit("second"), *parts)})
            .withColumn("bucket", F.pmod(F.xxhash64("low", "high"), F.lit(buckets)).cast("int")))


def write_ids(docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text, writes shards and index under ``folder`` and returns the list
    of documents: key, copy, shard, position and length in ids, and start, the number of ids
    of all documents before it.

    Null and empty texts give the end id alone. A null key sorts first. Rows that share a key
    are all stored and told apart by ``copy``, counted from 0. Other columns are not stored."""
    system, at = fs.FileSystem.from_uri(folder)
    system.create_dir(at, recursive=True)
    kind_of_id = id_type(Tokenizer.from_file(tokenizer_path))
    end, width = np.array([END_ID], dtype=kind_of_id).tobytes(), np.dtype(kind_of_id).itemsize

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        name = f"shard-{context.partitionId():05d}-{context.taskAttemptId()}.ids"
        system, at = fs.FileSystem.from_uri(folder)
        file, position, last, copy = None, 0, None, 0
        for batch in batches:
            rows = []
            file = file or system.open_output_stream(f"{at}/{name}")
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch[start:start + ROWS_AT_ONCE]
                for value, ids in zip(part["key"], encode(part["text"].tolist(), tokenizer_path, kind_of_id)):
                    copy = copy + 1 if position and value == last else 0
                    last = value
                    file.write(ids + end)
                    size = len(ids) // width + 1
                    rows.append((value, copy, context.partitionId(), name, position, size))
                    position += size
            yield pd.DataFrame(rows, columns=["key", "copy", "number", "shard", "position", "length"])
        if file:
            file.close()

    kind = docs.schema[key].dataType.simpleString()
    entries = written(
        docs.select(F.col(key).cast("string").alias("key"), F.col(key).alias("_order"), F.col(text).alias("text"))
        .repartitionByRange("_order").sortWithinPartitions("_order").select(F.coalesce("key", F.lit("")).alias("key"), "text")
        .mapInPandas(shard, "key string, copy long, number int, shard string, position long, length long"), "id-entries")
    shards = entries.groupBy("number").agg(F.sum("length").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    entries = entries.join(F.broadcast(shards.select("number", before.alias("_before"))), "number")
    buckets = entries.count() // KEYS_PER_BUCKET + 1
    _write(f"{folder}/layout", f"{buckets} {kind_of_id}".encode())

    def index(group: pd.DataFrame) -> pd.DataFrame:
        low, high = (group[x].to_numpy().astype(np.uint64) for x in ("low", "high"))
        hashed = PerfectHash.build(low, high)
        order = np.argsort(hashed.number(low, high))
        names, shard = np.unique(group["shard"].to_numpy(dtype=str), return_inverse=True)
        content = io.BytesIO()
        np.savez(content, sizes=[len(x) for x in hashed.levels], bits=np.packbits(np.concatenate(hashed.levels)),
                 fingerprint=high[order].astype(np.uint32), names=names, shard=shard[order].astype(np.uint32),
                 **{x: group[x].to_numpy()[order] for x in ("position", "length", "start")})
        bucket = int(group["bucket"].iloc[0])
        _write(f"{folder}/index-{bucket:05d}-{TaskContext.get().taskAttemptId()}.npz", content.getvalue())
        return pd.DataFrame({"bucket": [bucket], "file": [f"index-{bucket:05d}-{TaskContext.get().taskAttemptId()}.npz"]})

    entries = entries.withColumn("start", F.col("_before") + F.col("position")).drop("_before", "number")
    files = _hashed(entries, buckets).groupBy("bucket").applyInPandas(index, "bucket int, file string").collect()
    _write(f"{folder}/index", "\n".join(f"{row.bucket} {row.file}" for row in files).encode())
    return entries.withColumn("key", F.when(F.col("key") != "", F.col("key")).cast(kind))


@lru_cache(maxsize=4)
def _layout(folder: str) -> tuple[int, str]:
    """Number of index buckets and type of the ids."""
    buckets, kind = _read(f"{folder}/layout").decode().split()
    return int(buckets), kind


@lru_cache(maxsize=4)
def _index_files(folder: str) -> dict[int, str]:
    lines = (line.split(" ", 1) for line in _read(f"{folder}/index").decode().splitlines())
    return {int(bucket): name for bucket, name in lines}


@lru_cache(maxsize=4)
def _bucket(folder: str, bucket: int) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    stored = dict(np.load(io.BytesIO(_read(f"{folder}/{_index_files(folder)[bucket]}"))))
    sizes = stored["sizes"]
    bits = np.unpackbits(stored["bits"], count=int(sizes.sum())).astype(bool)
    return PerfectHash(np.split(bits, np.cumsum(sizes)[:-1])), stored


def find(folder: str, bucket: int, low: np.ndarray, high: np.ndarray) -> pd.DataFrame:
    """Shard, position, length and start of each key of a bucket; a null shard where the
    fingerprint says that the key was never stored."""
    columns = ("position", "length", "start")
    if bucket not in _index_files(folder):
        return pd.DataFrame({"shard": [None] * len(low)} | {x: 0 for x in columns})
    hashed, stored = _bucket(folder, bucket)
    slot = hashed.number(low, high)
    known = (slot >= 0) & (stored["fingerprint"][slot] == high.astype(np.uint32))
    return pd.DataFrame({"shard": np.where(known, stored["names"][stored["shard"][slot]], None)}
                        | {x: stored[x][slot] for x in columns})


def read_ids(keys: DataFrame, folder: str) -> DataFrame:
    """Looks each row of ``keys`` (key, copy) up in the index and reads its ids from the shard:
    key, copy, start and ids, little-endian unsigned 32-bit integers. Keys that were never stored give no row."""
    kind = keys.schema["key"].dataType.simpleString()
    buckets, kind_of_id = _layout(folder)
    width = np.dtype(kind_of_id).itemsize

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket, group in batch.groupby("bucket"):
                low, high = (group[x].to_numpy().astype(np.uint64) for x in ("low", "high"))
                found = find(folder, int(bucket), low, high)
                found.insert(0, "key", group["key"].to_numpy())
                found.insert(1, "copy", group["copy"].to_numpy())
                yield found[found["shard"].notna()]

    def payload(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, at = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, group in batch.groupby("shard"):
                with system.open_input_file(f"{at}/{name}") as file:
                    for first in range(0, len(group), ROWS_AT_ONCE):
                        part = group[first:first + ROWS_AT_ONCE]
                        ids = [np.frombuffer(file.read_at(width * n, width * i), dtype=kind_of_id).astype("<u4").tobytes()
                               for i, n in zip(part["position"], part["length"])]
                        yield part[["key", "copy", "start"]].assign(ids=ids)

    located = (_hashed(keys, buckets).repartition("bucket").sortWithinPartitions("bucket")
               .mapInPandas(locate, f"key {kind}, copy long, shard string, position long, length long, start long"))
    return (located.repartition("shard").sortWithinPartitions("shard", "position")
            .mapInPandas(payload, f"key {kind}, copy long, start long, ids binary"))


def document_id_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents, reads every document back by its key and returns its
    place, its number of ids and their checksum."""
    folder = fresh_folder(spark, "ids")
    entries = write_ids(documents(spark, data_dir), folder, tokenizer_file(BYTE_TOKENIZER))
    return read_ids(entries.select("key", "copy"), folder).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
