"""Toxic-text classifier: a small convolutional network over hashed word embeddings, trained in NumPy.

A word's embedding is the mean of the vectors of its hashed parts: the word
itself and its first letters, so that unseen forms of a known stem still
count. Filters over one, two and three words run along the whole text, the
highest value of each is kept, and a logistic unit turns these into a score.
The network learns from a bounded sample of labelled texts; what share of the
score rejects a document is then calibrated for each language.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Labelled texts that the network learns from, and their characters in all.
SAMPLE_TEXTS = 12_000
SAMPLE_CHARS = 40_000_000
BUCKETS = 1 << 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEMS = (4, 5, 6)
EPOCHS = 3
BATCH = 64
#: Words whose vectors a task remembers at once.
KNOWN_WORDS = 200_000
WORD = re.compile(r"[^\W\d_]+")
DEFAULT_THRESHOLD = 0.5


def word_parts(word: str) -> list[int]:
    """Buckets of a word and of its stems."""
    return [zlib.crc32(part.encode()) % BUCKETS for part in [f"={word}", *(word[:n] for n in STEMS)]]


@dataclass
class Network:
    embedding: np.ndarray
    filters: list[np.ndarray]  # one of width x dimensions x filters for each width
    out: np.ndarray
    bias: np.ndarray
    _memory: dict = field(default_factory=dict)

    @staticmethod
    def start(rng: np.random.Generator, odds: np.ndarray, share: float) -> Network:
        """The first dimension starts as the class log-odds of each bucket, which the first filters pass on."""
        embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        embedding[:, 0] = odds
        filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0, 0] = 1
        out = rng.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        out[::FILTERS] = 0.5
        return Network(embedding, filters, out, np.array([np.log(share / (1 - share))], np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.out, self.bias]

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without words gets what the bias alone gives."""
        if not self._memory or len(self._memory["ids"]) > KNOWN_WORDS:
            flat = np.concatenate([f.transpose(1, 0, 2).reshape(DIMENSIONS, -1) for f in self.filters], 1)
            table = np.zeros((KNOWN_WORDS // 8, flat.shape[1]), np.float32)
            self._memory.update(ids={}, flat=flat, table=table)
        ids, words = self._memory["ids"], WORD.findall((text or "").lower())
        new = [w for w in dict.fromkeys(words) if w not in ids]
        if new:
            first = len(ids)
            ids.update(zip(new, range(first, first + len(new))))
            while len(self._memory["table"]) < len(ids):
                self._memory["table"] = np.concatenate([self._memory["table"], np.zeros_like(self._memory["table"])])
            parts = np.array([word_parts(w) for w in new])
            self._memory["table"][first : len(ids)] = self.embedding[parts].mean(1) @ self._memory["flat"]
        rows = self._memory["table"][np.fromiter(map(ids.__getitem__, words), np.int64, len(words))]
        pooled, column = [], 0
        for width in WIDTHS:
            value = 0
            for step in range(width):
                value = value + rows[step : max(len(rows) - width + 1, 0) + step, column : column + FILTERS]
                column += FILTERS
            pooled.append(np.maximum(value.max(0, initial=0), 0))
        return float(1 / (1 + np.exp(-(np.concatenate(pooled) @ self.out + self.bias[0]))))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_memory": {}}


def _gradients(net: Network, docs: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Log-loss gradients; only the words at each filter's highest value take part."""
    grads = [np.zeros_like(a) for a in net.arrays()[1:]]
    moved = np.zeros_like(net.embedding)
    for parts, label in zip(docs, labels):
        x = net.embedding[parts].mean(1)
        pooled, where = np.zeros(len(net.out), np.float32), []
        for k, (width, f) in enumerate(zip(WIDTHS, net.filters)):
            if len(x) < width:
                where.append(None)
                continue
            value = sum(x[step : len(x) - width + 1 + step] @ f[step] for step in range(width))
            where.append(value.argmax(0))
            pooled[k * FILTERS : (k + 1) * FILTERS] = np.maximum(value[where[-1], range(FILTERS)], 0)
        error = 1 / (1 + np.exp(-(pooled @ net.out + net.bias[0]))) - label
        grads[-1] += error
        grads[-2] += error * pooled
        for k, (width, f) in enumerate(zip(WIDTHS, net.filters)):
            if where[k] is None:
                continue
            back = error * net.out[k * FILTERS : (k + 1) * FILTERS] * (pooled[k * FILTERS : (k + 1) * FILTERS] > 0)
            for step in range(width):
                at = where[k] + step
                grads[k][step] += x[at].T * back
                np.add.at(moved, parts[at], (f[step] * back).T[:, None, :] / parts.shape[1])
    return [moved, *grads]


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> Network:
    """A network fitted to labels 0 and 1 by Adam. One class alone gives its constant score."""
    rng, share = np.random.default_rng(seed), (labels.sum() + 0.5) / (len(labels) + 1)
    known: dict[str, list[int]] = {}
    docs = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        docs.append(np.array([known.get(w) or known.setdefault(w, word_parts(w)) for w in words]).reshape(-1, 1 + len(STEMS)).astype(np.int32))
    seen = np.ones((2, BUCKETS))
    for parts, label in zip(docs, labels):
        seen[int(label), np.unique(parts)] += 1
    sizes = np.bincount(labels.astype(int), minlength=2)
    odds = np.log(seen[1] / (sizes[1] + 2)) - np.log(seen[0] / (sizes[0] + 2)) if sizes.all() else np.zeros(BUCKETS)
    # Buckets seen a few times tell little of the class.
    net = Network.start(rng, (odds * np.clip((seen.sum(0) - 2) / 20, 0, 1)).clip(-4, 4), share)
    if not sizes.all():
        net.out[:] = 0
        return net
    first, second = ([np.zeros_like(a) for a in net.arrays()] for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(docs))
        for start in range(0, len(docs), BATCH):
            own, step = order[start : start + BATCH], step + 1
            for a, g, m, v in zip(net.arrays(), _gradients(net, [docs[i] for i in own], labels[own]), first, second):
                g /= len(own)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                a -= 0.01 / (1 + epoch) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
    return net


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the fewest errors, in the middle of the gap between the scores it parts."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    errors = np.r_[0, np.cumsum(labels)] + np.r_[np.cumsum((1 - labels)[::-1])[::-1], 0]
    edges = np.r_[0, scores, 1]
    width = np.diff(edges)
    best = max(np.flatnonzero(errors == errors.min()), key=lambda i: width[i])
    return float(edges[best] + width[best] / 2)


def learning_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> DataFrame:
    """text, lang and toxic of at most ``rows`` labelled documents of at most ``chars`` characters in all, chosen by a hash of their id.

    Texts are whole and of any length; the sample ends where the next one would not fit.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    sizes = texts.select("doc_id", F.length("text").alias("chars")).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.sum("chars").alias("chars"))
    # At most ``rows`` ids and lengths, in one task.
    so_far = F.sum("chars").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = sizes.select("doc_id", "toxic", so_far.alias("so_far")).where(F.col("so_far") <= chars).select("doc_id", "toxic")
    return texts.join(F.broadcast(fitting), "doc_id").select("text", "lang", "toxic").limit(rows)


@dataclass
class Classifier:
    network: Network
    thresholds: dict[str, float]

    def score(self, text: str | Column) -> Column:
        """The score of a whole text, for any column of texts."""
        network = self.network

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            return pa.array([network.score(t.as_py()) for t in texts], pa.float64())

        return run(text)

    def threshold(self, lang: str) -> Column:
        """The score that rejects a text of this language; of unknown ones, the default."""
        chosen = F.lit(DEFAULT_THRESHOLD)
        for name, value in self.thresholds.items():
            chosen = F.when(F.col(lang) == name, value).otherwise(chosen)
        return chosen


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_TEXTS) -> Classifier:
    """Trains on four fifths of the sample; the rest calibrates the thresholds of languages with both classes."""
    sample = learning_sample(docs, labels, rows).toPandas()
    toxic = sample["toxic"].to_numpy(np.int64)
    aside = np.array([zlib.crc32(t.encode()) % 5 == 0 for t in sample["text"]], bool)
    network = train(sample["text"][~aside].tolist(), toxic[~aside])
    thresholds = {}
    for lang, own in sample[aside].groupby("lang"):
        if own["toxic"].nunique() == 2 and len(own) >= 50:
            scores = np.array([network.score(t) for t in own["text"]])
            thresholds[lang] = calibrate(scores, own["toxic"].to_numpy(np.int64))
    return Classifier(network, thresholds)


def drop_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Documents that score below their language's threshold, with all their columns.

    Null texts count as empty; repeated rows get one decision; an empty table
    stays empty.
    """
    kept = docs.select(F.struct("*").alias("doc"), classifier.score("text").alias("score"))
    return kept.where(F.col("score") < classifier.threshold("doc.lang")).select("doc.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a network that never saw the held-out fifth of the ids."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    classifier = fit_classifier(docs, labels.where(~held_out))
    scored = docs.select("doc_id", "lang", classifier.score("text").alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         (F.col("score") >= classifier.threshold("lang")).alias("rejected"))
