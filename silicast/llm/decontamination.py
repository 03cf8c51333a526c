"""Finds test items of a benchmark inside training documents.

The Smith-Waterman method aligns an item with a document word by word, so copies with words
changed, added or left out still score high. A score over the limit leaves only so many edits,
and each edit breaks two pairs of neighbouring words at most. So every copy keeps a known
number of an item's pairs, also of any choice of them that is large enough. The pairs that
fewest items share are looked up, and each place that holds enough of them is aligned."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silicast.llm.common import documents
from silicast.llm.shingles import word_hashes

MATCH, MISMATCH, GAP = 2, -1, -1
#: Least alignment score, as a share of that of an exact copy.
MIN_SCORE = 0.6
#: Words in a row that tell a text. Items have so many at least, and alignments score as much.
LEAST_WORDS = 5
#: Words of a document from one word of a pair to the other, at most: two may be put in between.
REACH = 3
#: Words and table cells that are worked on at once.
WORDS_AT_ONCE, CELLS_AT_ONCE = 200_000, 1_000_000
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000


def alignment_scores(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment of each row of ``items`` with the same row of ``windows``."""
    steps = -GAP * np.arange(windows.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(windows), dtype=np.int32)
    for word in items.T:
        new = np.maximum(0, row + GAP)
        np.maximum(new[:, 1:], row[:, :-1] + np.where(windows == word[:, None], MATCH, MISMATCH), out=new[:, 1:])
        row = np.maximum.accumulate(new + steps, axis=1) - steps
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _pairs(words: np.ndarray, apart: int = 1) -> np.ndarray:
    """A hash for each word and the one ``apart`` words on."""
    mixed = (words[:-apart] * np.uint64(0x9E3779B97F4A7C15)) ^ words[apart:]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


class ItemIndex:
    """Pairs of neighbouring words of test items, and what it takes to be a copy of each."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        self.sizes = np.array([len(words) for words in items])
        self.least = np.maximum(np.ceil(MIN_SCORE * MATCH * self.sizes - 1e-9).astype(int), MATCH * LEAST_WORDS)
        spare = MATCH * self.sizes - self.least
        # A changed word costs three points and breaks two pairs; no other edit breaks more for its cost.
        broken = 2 * spare // 3
        self.needed = np.maximum(1, (self.sizes - 1 - broken) // 3)
        #: Words of a document that a copy can stretch over.
        self.span = self.sizes + spare
        pairs = [_pairs(words) for words in items]
        _, place, count = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        common = np.split(count[place], np.cumsum(self.sizes - 1)[:-1])
        # Of so many pairs, the edits of a copy leave at least the number needed.
        chosen = [own[np.argsort(rank, kind="stable")[:size]] for own, rank, size in zip(pairs, common, broken + self.needed)]
        table = np.unique(np.rec.fromarrays([np.concatenate(chosen), np.repeat(np.arange(len(items)), list(map(len, chosen)))], names="pair,item"))
        self.pair, self.item = table["pair"].copy(), table["item"].copy()
        self.shift = np.uint64(64 - max(16, int(len(table)).bit_length() + 4))
        self.known = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.known[self.pair >> self.shift] = True

    def places(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first word and text of every stretch of ``words`` that may hold a copy. ``text``
        has the number of each word's text. A stretch is as long as ``width`` says."""
        found = []
        for apart in range(1, min(REACH, len(words) - 1) + 1):
            pairs = _pairs(words, apart)
            at = np.flatnonzero(self.known[pairs >> self.shift])
            low, high = np.searchsorted(self.pair, pairs[at], "left"), np.searchsorted(self.pair, pairs[at], "right")
            size = high - low
            entry = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            found.append(self.item[entry] * len(words) + np.repeat(at, size))
        item, at = np.divmod(np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=int), max(1, len(words)))
        last = np.arange(len(item)) + self.needed[item] - 1
        inside = np.flatnonzero(last < len(item))
        first, last = inside, last[inside]
        near = (item[first] == item[last]) & (text[at[first]] == text[at[last]]) & (at[last] - at[first] < self.span[item[first]])
        item, start, own = item[first[near]], at[last[near]], text[at[first[near]]]
        # Stretches start at every so many words, so that those around one copy fall together.
        step = self.step(item)
        stretch = np.unique(np.stack([item, (start - self.span[item] + 1) // step * step, own]), axis=1)
        return stretch[0], stretch[1], stretch[2]

    def step(self, item: np.ndarray) -> np.ndarray:
        return self.span[item] // 4 + 1

    def width(self, item: np.ndarray) -> np.ndarray:
        return 2 * self.span[item] + self.step(item)

    def copies(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text (its number), item and score of the copies in some texts, given as word hashes."""
        words, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), list(map(len, texts)))
        ends = np.cumsum(list(map(len, texts)))
        item, start, own = self.places(words, text)
        stop = np.minimum(start + self.width(item), ends[own])
        start = np.maximum(start, ends[own] - np.array(list(map(len, texts)))[own])
        order, scores = np.argsort(self.sizes[item], kind="stable"), np.zeros(len(item))
        while len(order):
            # The longest items come first, so that rows of one table are about as long.
            part = order[-max(1, CELLS_AT_ONCE // int(self.width(item[order[-1:]])[0])):]
            order = order[:-len(part)]
            rows, windows = (np.zeros((len(part), int(size.max())), dtype=np.uint64) for size in (self.sizes[item[part]], (stop - start)[part]))
            for i, k in enumerate(part):
                rows[i, :self.sizes[item[k]]] = self.items[item[k]]
                windows[i, :stop[k] - start[k]] = words[start[k]:stop[k]]
            # What fills up short rows must not match.
            rows[np.arange(rows.shape[1]) >= self.sizes[item[part]][:, None]] = 1
            scores[part] = alignment_scores(rows, windows)
        copy = scores >= self.least[item]
        return own[copy], item[copy], scores[copy] / (MATCH * self.sizes[item[copy]])


def _search(docs: DataFrame, items: list[np.ndarray]) -> DataFrame:
    """key, item (its number) and score of every copy."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(shared.value)
        for batch in batches:
            texts, first, size = [], 0, 0
            for end, value in enumerate(batch["text"], 1):
                texts.append(word_hashes(value, marks=False))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or end == len(batch):
                    text, item, score = index.copies(texts)
                    yield pd.DataFrame({"key": batch["key"].iloc[first + text].to_numpy(), "item": item, "score": score})
                    texts, first, size = [], end, 0

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(search, f"key {kind}, item int, score double").groupBy("key", "item").agg(F.max("score").alias("score"))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document that holds a test item, whole or edited: key, item key and score, the
    best alignment as a share of an exact copy's.

    Documents are searched whole. The benchmark may be of any size: its items are taken in
    passes of ``ITEMS_PER_PASS``. Items under five words are too short to tell and are left
    out, as are null texts; case and ASCII punctuation don't count. Rows that share a key
    count as one document, and a null key is a key like others."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    items = benchmark.select(F.col(item_key).alias("item_key"), F.col(item_text).alias("item_text")).where("item_text IS NOT NULL")
    passes = items.count() // ITEMS_PER_PASS + 1
    kinds = f"{key} {docs.schema['key'].dataType.simpleString()}, {item_key} {items.schema['item_key'].dataType.simpleString()}, score double"
    result = spark.createDataFrame([], kinds)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_key", "item_text"), F.lit(passes)) == number).collect()
        hashed = [(row.item_key, words) for row in part if len(words := word_hashes(row.item_text, marks=False)) >= LEAST_WORDS]
        if not hashed:
            continue
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(hashed)], f"item int, item_key {items.schema['item_key'].dataType.simpleString()}")
        found = _search(docs, [words for _, words in hashed]).join(F.broadcast(names), "item")
        result = result.union(found.select("key", "item_key", "score"))
    return result


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold test items of the benchmark table, with the items."""
    return contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
