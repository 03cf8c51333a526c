"""Toxicity scores from a support vector machine over a subsequence string kernel.

The kernel compares two words by the letter triples they share, in order but not
necessarily side by side; a gap lowers a triple's weight. So an insult still resembles
itself when letters are inserted, dropped or kept apart by punctuation. Neighbouring words and
runs of very short words also count as one word, for insults of several words and those with
blanks between their letters. The machine works on the Nyström map of the kernel to a set of
landmark words. It is trained on a sample of labelled texts: of each toxic text the word that
tells it apart best, against words of clean texts. A text is as toxic as its worst word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silicast.llm.common import documents, written

#: Most labelled texts that a model is fitted on.
SAMPLE_TEXTS = 8_000
LANDMARKS = 400
#: Gaps in a letter triple: letters skipped before its second and its third letter.
GAPS = ((0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))
DECAY = 0.6
FEATURES = 1 << 18
TOXIC_SCORE = 0.7
MARKS = r"[^\p{L}\p{N}\s]"
MARK = re.compile(r"[\W_]+")
PUNCTUATION = re.compile(r"(?:[^\w\s]|_)+")
#: Three or more words in a row of one letter, and of one or two.
SPELLED = [re.compile(rf"(?<![^\W_])[^\W_]{size}(?:[\W_]+[^\W_]{size}){{2,}}(?![^\W_])") for size in ("", "{1,2}")]
#: Letters of a long run that are taken as one word, and from one such word to the next.
RUN, RUN_STEP = 12, 4


def words_of(text: str | None) -> list[str]:
    """The words of a text in small letters and without marks."""
    return PUNCTUATION.sub("", text or "").lower().split()


def spelled_out(text: str | None) -> list[str]:
    """Runs of very short words, each as one word; long runs in overlapping pieces."""
    runs = [MARK.sub("", run).lower() for pattern in SPELLED for run in pattern.findall(text or "")]
    return [run[i:i + RUN] for run in runs for i in range(0, max(1, len(run) - RUN + RUN_STEP), RUN_STEP)]


def terms(text: str | None) -> set[str]:
    """What counts as a word of a text: its words, each two neighbours, and runs of very short words."""
    words = words_of(text)
    return {*words, *map("".join, zip(words, words[1:])), *spelled_out(text)}


def _feature(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Numbers of letter triples."""
    mixed = (a * np.uint64(1_000_003) + b) * np.uint64(1_000_003) + c
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)).astype(np.int64)


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and weight of the gapped letter triples of each word. Word starts and ends
    count as letters. Rows are scaled to length 1, or a little more if triples repeat in a word."""
    framed = [f"\x02{word}\x03\x03" for word in words]
    letters = np.frombuffer("".join(framed).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(words)), [len(x) for x in framed])
    entries = []
    for number, (first, second) in enumerate(GAPS):
        b, c = 1 + first, 2 + first + second
        inside = np.flatnonzero(row[:-c] == row[c:]) if len(row) > c else np.zeros(0, dtype=int)
        mixed = _feature(letters[inside], letters[inside + b], letters[inside + c])
        entries.append((row[inside] * FEATURES + mixed) * 8 + number)
    # The gap's number rides along in the last three bits, as plain sorting is fastest.
    entry = np.sort(np.concatenate(entries))
    key, weight = entry >> 3, np.array([DECAY ** sum(gap) for gap in GAPS])[entry & 7]
    norm = np.sqrt(np.bincount(key // FEATURES, weight ** 2, minlength=len(words)))
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    key = key[starts]
    return key // FEATURES, key % FEATURES, np.add.reduceat(weight, starts) / norm[key // FEATURES]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity, 0 to 1, of each word with each landmark."""
    row, feature, weight = triples(landmarks)
    used, feature = np.unique(feature, return_inverse=True)
    dense = np.zeros((len(used) + 1, len(landmarks)), dtype=np.float32)
    dense[feature, row] = weight
    out = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(words), 500):
        row, feature, weight = triples(words[start:start + 500])
        at = np.searchsorted(used, feature)
        at[used[np.minimum(at, len(used) - 1)] != feature] = len(used)
        products = dense[at] * weight[:, None].astype(np.float32)
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        out[start + row[starts]] = np.add.reduceat(products, starts)
    return out


@dataclass
class ToxicityModel:
    """Landmark weights folded into one weight for each letter triple, an intercept, and the
    scale that turns the margin of the worst word into a score."""

    weights: np.ndarray
    intercept: float
    threshold: float = 0.0
    slope: float = 4.0

    def word_margins(self, words: list[str]) -> np.ndarray:
        row, feature, weight = triples(words)
        return np.bincount(row, self.weights[feature] * weight, minlength=len(words)) + self.intercept

    def span_margins(self, letters: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """``word_margins`` of strings that each go from word ``first`` to word ``last`` of one long row of letters.

        The triples of the whole row are weighed once. A string's sum is the difference of two
        running totals, and the triples with its start or end, which depend on that word alone."""
        starts, size = np.r_[0, ends[:-1]], ends[last] - np.r_[0, ends[:-1]][first]
        row = np.r_[letters.astype(np.uint64), np.zeros(5, dtype=np.uint64)]
        opening, closing = np.full(len(ends), 2, dtype=np.uint64), np.full(len(ends), 3, dtype=np.uint64)
        total, squares, edge = np.zeros(len(first)), np.zeros(len(first)), np.zeros((2, len(ends)))
        for gap in GAPS:
            decay, b, c = DECAY ** sum(gap), 1 + gap[0], 2 + sum(gap)
            running = np.r_[0, np.cumsum(self.weights[_feature(row[:-c], row[b:len(row) - c + b], row[c:])])]
            total += decay * (running[np.maximum(ends[last] - c, starts[first])] - running[starts[first]])
            squares += decay ** 2 * (size + 3 - c)
            edge[0] += decay * self.weights[_feature(opening, row[starts + b - 1], row[starts + c - 1])]
            at = np.maximum(ends - c, 0)
            middle = closing if b == c - 1 else row[at + 1 + b]
            edge[1] += decay * (self.weights[_feature(row[at], row[at + b], closing)] + self.weights[_feature(row[at + 1], middle, closing)])
        margins = (total + edge[0][first] + edge[1][last]) / np.sqrt(np.maximum(squares, 1)) + self.intercept
        # In strings under four letters, triples reach from start to end. There are few such strings.
        short = np.flatnonzero(size < 4)
        texts = [letters[i:j].tobytes() for i, j in zip(starts[first[short]].tolist(), ends[last[short]].tolist())]
        known = list(dict.fromkeys(texts))
        if known:
            found = dict(zip(known, self.word_margins([x.decode("utf-32-le") for x in known]).tolist()))
            margins[short] = [found[x] for x in texts]
        return margins

    def _term_margins(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words; and for each term its text, first and last word, and margin."""
        found, runs = [words_of(text) for text in texts], [spelled_out(text) for text in texts]
        words = [word for group in (found, runs) for part in group for word in part]
        number = np.tile(np.arange(len(texts)), 2)
        text = np.repeat(number, [len(part) for group in (found, runs) for part in group])
        plain = sum(map(len, found))
        pair = np.flatnonzero(text[:max(plain - 1, 0)] == text[1:max(plain, 1)])
        first, last = np.r_[np.arange(len(words)), pair], np.r_[np.arange(len(words)), pair + 1]
        if not words:
            return words, text, first, last, np.zeros(0)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        return words, text[first], first, last, self.span_margins(letters, ends, first, last)

    def text_margins(self, texts: list[str | None]) -> np.ndarray:
        """Margin of the worst word of each text; that of no word for empty texts."""
        _, text, _, _, margins = self._term_margins(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, margins)
        return np.where(np.isinf(worst), self.intercept, worst)

    def worst_term(self, text: str | None) -> str:
        """The worst word of a text, in small letters and without marks."""
        words, _, first, last, margins = self._term_margins([text])
        if not words:
            return ""
        worst = int(np.argmax(margins))
        return "".join(words[first[worst]:last[worst] + 1])

    def scores(self, margins: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, ``TOXIC_SCORE`` at the threshold."""
        level = np.log(TOXIC_SCORE / (1 - TOXIC_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins - self.threshold) + level, -50, 50)))


def _support_vectors(features: np.ndarray, sign: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps over the rows inside the margin."""
    features = np.c_[features, np.ones(len(features))]
    weights, ridge = np.zeros(features.shape[1]), np.eye(features.shape[1]) * 0.1
    for _ in range(30):
        inside = sign * (features @ weights) < 1
        x, c = features[inside], importance[inside]
        new = np.linalg.solve(x.T @ (x * c[:, None]) + ridge, x.T @ (c * sign[inside]))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def fit(toxic_words: dict[str, int], clean_words: list[str]) -> ToxicityModel:
    """Fits the machine. ``toxic_words`` has the number of texts each stands for. Clean words
    that the machine of one step takes for toxic join the training set of the next."""
    toxic = sorted(toxic_words, key=lambda word: (-toxic_words[word], word))
    random = np.random.default_rng(0)
    clean = [clean_words[i] for i in random.permutation(len(clean_words))[:4_000]]
    if not toxic or not clean:
        return ToxicityModel(np.zeros(FEATURES), -1.0)
    for _ in range(4):
        landmarks = toxic[:LANDMARKS // 2] + clean[-LANDMARKS // 2:]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        keep = values > 1e-4
        root = vectors[:, keep] / np.sqrt(values[keep])
        words = toxic + clean
        sign = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
        importance = np.r_[[10.0 * min(toxic_words[x], 10) for x in toxic], np.ones(len(clean))]
        weights = _support_vectors(kernel(words, landmarks) @ root, sign, importance)
        row, feature, weight = triples(landmarks)
        table = np.bincount(feature, weight * (root @ weights[:-1])[row], minlength=FEATURES)
        model = ToxicityModel(table, float(weights[-1]))
        margins = np.concatenate([model.word_margins(clean_words[i:i + 20_000]) for i in range(0, len(clean_words), 20_000)])
        known = set(clean)
        hard = [clean_words[i] for i in np.argsort(-margins)[:1_000] if clean_words[i] not in known and margins[i] > -0.9]
        if not hard:
            break
        clean += hard
    return model


def train(texts: DataFrame) -> ToxicityModel:
    """A model from labelled texts: columns text and toxic, 0 or 1. Reads all of them, so pass
    a bounded sample. Rows with a null text or label are left out; without both labels the
    model calls nothing toxic."""
    plain = F.lower(F.regexp_replace("text", MARKS, ""))
    rows = texts.where("text IS NOT NULL AND toxic IS NOT NULL").withColumn("_id", F.monotonically_increasing_id())
    # Spread out, as a sample of this size may come in one piece.
    rows = written(rows.select("_id", "text", "toxic").repartition(48), "labelled-texts")

    @F.pandas_udf("array<string>")
    def all_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms(text)) for text in texts])

    words = rows.select("_id", "toxic", F.explode(all_terms("text")).alias("word")).where("word != ''")
    total = rows.groupBy("toxic").count().collect()
    n = {row.toxic: row["count"] for row in total}
    counts = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    evidence = F.col("t") * F.log((F.col("t") + 0.5) * (n.get(0, 0) + 1) / ((F.col("c") + 0.5) * (n.get(1, 0) + 1)))
    counts = written(counts.withColumn("evidence", evidence), "word-counts")
    telling = (words.where("toxic = 1").join(counts.where("t > 9 * c"), "word")
               .groupBy("_id").agg(F.max_by("word", F.struct("evidence", "word")).alias("word")).groupBy("word").count())
    toxic = {row.word: row["count"] for row in telling.collect()}
    single = rows.where("toxic = 0").select(F.explode(F.split(plain, r"\s+")).alias("word")).where("word != ''").distinct()
    clean = single.orderBy("word").toPandas()["word"].tolist()
    model = fit(toxic, clean)
    # Words taken together are too many to fit on; those that mislead the machine join the others.
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def worst(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.worst_term(text) for text in texts], dtype=object)

    misleading = {row.word for row in rows.where("toxic = 0").select(worst("text").alias("word")).distinct().collect()} - {""}
    if not misleading <= set(clean):
        model = fit(toxic, sorted(misleading.union(clean)))
    margins = score(rows, model, margin="margin").select("toxic", "margin").toPandas()
    return calibrated(model, margins["margin"].to_numpy(), margins["toxic"].to_numpy())


def calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Sets the threshold that gives the best F1 on labelled texts, half way between its neighbours."""
    if not toxic.any() or toxic.all():
        model.threshold = 1.0
        return model
    order = np.argsort(-margins, kind="stable")
    hits, ranked = np.cumsum(toxic[order]), margins[order]
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = 0
    best = int(np.argmax(f1))
    model.threshold = float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", margin: str | None = None) -> DataFrame:
    """Adds the toxicity score of each whole text, from 0 to 1. Null and empty texts get the
    low score of a text without words. ``margin`` names a column for the raw margin instead."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        model, values, parts, size = shared.value, texts.tolist(), [], 0
        start = 0
        for end, value in enumerate(values, 1):
            size += len(value or "")
            if size > 200_000 or end == len(values):
                parts.append(model.text_margins(values[start:end]))
                start, size = end, 0
        margins = np.concatenate(parts) if parts else np.zeros(0)
        return pd.Series(margins if margin else model.scores(margins))

    return docs.withColumn(margin or score, scored(F.col(text)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart for tests: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_TEXTS) -> DataFrame:
    """Texts and labels of at most ``size`` documents that aren't held out, chosen by a hash of the id."""
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out third."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train(labelled_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
