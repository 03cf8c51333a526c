"""Language-model scores of documents: masked pseudo-likelihood.

A small network sees the two words before and the two words after a place and predicts the
word there, in two factors: the network gives the probability of the word's class, and the
corpus the word's share of all words of that class. Frequent words are classes of their own;
the others share classes by their last letters. A document's score is the sum of the
log-probabilities of all its words, each given its neighbours. The network is trained on the
whole corpus: in each round every task trains a copy on its documents, and the copies are
averaged by the words they have seen."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silicast.llm.common import Memo, documents, written

FREQUENT, ENDINGS = 95, 32
#: Class 0 stands for what lies before and after a text.
CLASSES = 1 + FREQUENT + ENDINGS
WIDTH, NEIGHBOURS = 16, (-2, -1, 1, 2)
#: Most frequent words, whose counts every task holds. Those of all others are joined.
COMMON = 20_000
#: Rounds of averaging; each round trains on another share of the documents.
ROUNDS = 3
BATCH, RATE = 1024, 0.1
MARKS = re.compile(r"[\W_]+")


def word_counts(docs: DataFrame) -> DataFrame:
    """word and count over the whole texts, lower-cased and without punctuation."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def plain() -> pd.DataFrame:
            bare = pd.DataFrame({"word": [MARKS.sub("", x).lower() for x in counts], "count": list(counts.values())})
            counts.clear()
            return bare[bare["word"] != ""].groupby("word", as_index=False).sum()

        for batch in batches:
            for text in batch["text"]:
                counts.update(text.split())
                if len(counts) > 300_000:
                    yield plain()
        if counts:
            yield plain()

    return (docs.select("text").where("text IS NOT NULL").mapInPandas(counted, "word string, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def class_totals(counts: DataFrame, frequent: list[str]) -> np.ndarray:
    """Words of the corpus in each class, repeated ones too; 1 for each frequent word's own class."""
    ending = (F.crc32(F.encode(F.right("word", F.lit(2)), "UTF-8")) % ENDINGS).cast("int")
    totals = np.ones(CLASSES)
    for row in counts.where(~F.col("word").isin(frequent)).groupBy(ending.alias("ending")).agg(F.sum("count").alias("total")).collect():
        totals[1 + FREQUENT + row.ending] = row.total
    return totals


@lru_cache(maxsize=1)
def _codes(common: tuple[str, ...]) -> Memo:
    """For each chunk of text the number of its word among the common ones, or their number
    plus its class, or -1 if it holds no word."""
    number = {word: i for i, word in enumerate(common)}

    def code(chunk: str) -> int:
        word = MARKS.sub("", chunk).lower()
        return number.get(word, len(common) + word_class(word)) if word else -1

    return Memo(code, limit=600_000)


def word_class(word: str) -> int:
    """The class of a word that isn't frequent."""
    return 1 + FREQUENT + zlib.crc32(word[-2:].encode()) % ENDINGS


def to_classes(docs: DataFrame, counts: DataFrame, key: str, text: str) -> DataFrame:
    """key, row (a number), classes, one number for each word of the text, share, the sum of
    the words' log-shares of their classes, and rare, the words whose log-count ``share`` lacks."""
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON).toPandas()
    words = common["word"].tolist()
    totals = class_totals(counts, words[:FREQUENT])
    own = np.array([*range(1, 1 + len(words[:FREQUENT])), *map(word_class, words[FREQUENT:])], dtype=np.int64)
    logs = np.log(common["count"].to_numpy(dtype=float) / totals[own])
    logs[:FREQUENT] = 0
    # After the common words stand the classes, for words of which only the class is known here.
    shared = docs.sparkSession.sparkContext.broadcast((tuple(words), np.r_[own, np.arange(CLASSES)].astype(np.uint8), np.r_[logs, -np.log(totals)]))

    @F.pandas_udf("classes binary, share double, rare array<string>")
    def classes(texts: pd.Series) -> pd.DataFrame:
        common, of_code, log_share = shared.value
        known, rows = _codes(common), []
        for value in texts:
            chunks = (value or "").split()
            codes = np.fromiter(map(known.__getitem__, chunks), dtype=np.int64, count=len(chunks))
            rare = [MARKS.sub("", chunks[i]).lower() for i in np.flatnonzero(codes >= len(common))]
            codes = codes[codes >= 0]
            rows.append((of_code[codes].tobytes(), log_share[codes].sum(), rare))
        return pd.DataFrame(rows, columns=["classes", "share", "rare"])

    return (docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), classes(F.col(text)).alias("c"))
            .select("key", "row", "c.*"))


class WindowNetwork:
    """Sums a vector for each neighbour, squashes the sum and predicts the class between."""

    shapes = ((len(NEIGHBOURS), CLASSES, WIDTH), (CLASSES, WIDTH), (CLASSES,))

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [int(np.prod(shape)) for shape in self.shapes]
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, sum(sizes))
            weights[-CLASSES:] = 0
        self.weights = weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.inputs, self.outputs, self.bias = (part.reshape(shape) for part, shape in zip(parts, self.shapes))

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(sum(self.inputs[i][around[i]] for i in range(len(NEIGHBOURS))))
        logits = hidden @ self.outputs.T + self.bias
        return hidden, logits

    def log_probabilities(self, around: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Of each class in ``centre``, given its neighbours, one row for each offset."""
        out = np.empty(len(centre), dtype=np.float64)
        for i in range(0, len(centre), BATCH):
            part = slice(i, i + BATCH)
            _, logits = self._forward(around[:, part])
            wanted = logits[np.arange(len(logits)), centre[part]]
            out[part] = wanted - np.log(np.exp(logits, out=logits).sum(axis=1))
        return out

    def train(self, around: np.ndarray, centre: np.ndarray, rate: float) -> None:
        """One pass of gradient steps over the given places."""
        for i in range(0, len(centre), BATCH):
            part = slice(i, i + BATCH)
            near, wanted = around[:, part], centre[part]
            hidden, error = self._forward(near)
            np.exp(error, out=error)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(error)), wanted] -= 1
            error *= rate / len(error) * 8
            back = (error @ self.outputs) * (1 - hidden ** 2)
            self.outputs -= error.T @ hidden
            self.bias -= error.sum(axis=0)
            one = np.zeros((CLASSES, len(wanted)), dtype=np.float32)
            for k in range(len(NEIGHBOURS)):
                one[near[k], np.arange(len(wanted))] = 1
                self.inputs[k] -= one @ back
                one[near[k], np.arange(len(wanted))] = 0


def places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours and class of every word of some texts, and the number of words of each text."""
    pad = max(map(abs, NEIGHBOURS))
    edge = bytes(pad)
    row = np.frombuffer(edge + edge.join(texts) + edge, dtype=np.uint8)
    at = np.flatnonzero(row)
    return np.stack([row[at + offset] for offset in NEIGHBOURS]), row[at], np.array([len(x) for x in texts])


def _blocks(column: pd.Series, size: int = 500_000) -> Iterator[list[bytes]]:
    block, total = [], 0
    for value in column:
        block.append(value)
        total += len(value)
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def train(corpus: DataFrame) -> WindowNetwork:
    """The network, trained on every word of ``corpus`` (key, classes) once."""
    network = WindowNetwork()
    for number in range(ROUNDS):
        shared = corpus.sparkSession.sparkContext.broadcast(network.weights)

        def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = WindowNetwork(shared.value.copy()), 0
            for batch in batches:
                for block in _blocks(batch["classes"]):
                    around, centre, _ = places(block)
                    order = np.random.default_rng(seen).permutation(len(centre))
                    own.train(around[:, order], centre[order], RATE * (1 - number / ROUNDS))
                    seen += len(centre)
            if seen:
                yield pd.DataFrame({"place": np.arange(len(own.weights)), "total": own.weights.astype(float) * seen, "seen": seen})

        part = corpus.where(F.pmod(F.xxhash64("classes"), F.lit(ROUNDS)) == number).select("classes")
        mean = (part.mapInPandas(trained, "place int, total double, seen long").groupBy("place")
                .agg((F.sum("total") / F.sum("seen")).alias("weight")).toPandas())
        if len(mean):
            network = WindowNetwork(mean.sort_values("place")["weight"].to_numpy())
    return network


def score(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Trains on all documents and scores each: key, n_words, log_likelihood, the sum over all
    words, and mean_log_likelihood. Texts that are null or without words have a sum of 0 and
    a null mean. Every row is scored, repeated ones too."""
    counts = written(word_counts(docs.select(F.col(text).alias("text"))), "word-counts")
    corpus = written(to_classes(docs, counts, key, text), "word-classes")
    shared = docs.sparkSession.sparkContext.broadcast(train(corpus).weights)

    @F.pandas_udf("double")
    def likelihood(classes: pd.Series) -> pd.Series:
        network, sums = WindowNetwork(shared.value), []
        for block in _blocks(classes):
            around, centre, sizes = places(block)
            ends = np.cumsum(sizes)
            total = np.r_[0, np.cumsum(network.log_probabilities(around, centre))]
            sums.append(total[ends] - total[ends - sizes])
        return pd.Series(np.concatenate(sums) if sums else [], dtype=float)

    # The logarithm of a count of 1 is 0, so words met once need no partner.
    rare = (corpus.select("row", F.explode("rare").alias("word")).join(counts.where("count > 1"), "word")
            .groupBy("row").agg(F.sum(F.log("count")).alias("rare_share")))
    words = F.octet_length("classes").cast("long")
    total = F.col("of_classes") + F.col("share") + F.coalesce("rare_share", F.lit(0.0))
    return (corpus.select("key", "row", "share", words.alias("n_words"), likelihood("classes").alias("of_classes")).join(rare, "row", "left")
            .select(F.col("key").alias(key), "n_words", total.alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score(documents(spark, data_dir))
