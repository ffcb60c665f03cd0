"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows more?

One dictionary is trained on ordinary text, the other on the words that toxic documents use far more often than
ordinary ones, their stems included. A window is one word between spaces: an insult is a few bytes shorter with the toxic dictionary,
any other word with the ordinary one. How much each difference in length says about a document, and from which sum on
it counts as toxic, is calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.llm.common import on_workers, texts

WORD = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
STEMS = (5, 6, 7)
LEVEL = 9
TOP = 10  # differences in length are counted up to this one
# Zstandard finds no match in the last bytes of its input. Both dictionaries hold these, so that they cost the same.
TAIL = b" 0#7%3@9&1$5#2%8@4&6$0%1#3@5&7$9%2#4@6&8"


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


class Distances(dict):
    """Word -> bytes saved by the toxic dictionary over the ordinary one; kept for up to ``max_words`` words."""

    def __init__(self, toxic: bytes, ordinary: bytes, max_words: int = 500_000):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False,
            window_log=17, min_match=3)
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                     compression_params=settings).compress for d in (toxic, ordinary))
        self.max_words = max_words

    def __missing__(self, word: bytes) -> int:
        window = b" " + word + b" " + TAIL
        saved = min(max(len(self.ordinary(window)) - len(self.toxic(window)), 0), TOP)
        if len(self) < self.max_words:
            self[word] = saved
        return saved


@dataclass
class Model:
    """Two dictionaries, what each saved length says, and the weights of a document's evidence."""

    toxic: bytes
    ordinary: bytes
    says: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> float:
        return 1 / (1 + math.exp(-min(max(float(features @ self.weights), -30), 30)))


def _counts(text: str | None, distances: Distances) -> np.ndarray:
    words = _words(text)
    return np.bincount(np.fromiter(map(distances.__getitem__, words), np.int64, len(words)), minlength=TOP + 1)


def _features(counts: np.ndarray, says: np.ndarray) -> np.ndarray:
    found = says * (counts > 0)
    return np.array([1.0, found.max(), math.sqrt(float(says @ counts)), math.log1p(counts.sum()) / 5])


def _dictionaries(rows: list[tuple[str, int]], size: int) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary; what is worth most stands last, where references are cheapest."""
    seen, used, total = (Counter(), Counter()), Counter(), [0, 0]
    for text, toxic in rows:
        words = _words(text)
        total[toxic] += 1
        seen[toxic].update({w for word in set(words) for w in (word, *(word[:n] for n in STEMS if len(word) > n))})
        if not toxic:
            used.update(words)
    rate = lambda w: seen[1][w] / max(total[1], 1) / ((seen[0][w] + 0.5) / max(total[0], 1))
    marked = [w for w, n in seen[1].items() if n >= 5 and rate(w) > 20]
    toxic = b" ".join([b"", *sorted(marked, key=lambda w: (seen[1][w], w)), b""])[-size:]
    ordinary = b" ".join([b"", *(w for w, _ in reversed(used.most_common(size // 4))), b""])[-size:]
    return toxic + TAIL, ordinary + TAIL


def learn(rows: list[tuple[str, int]], prior: float, size: int = 16_000) -> Model:
    """Train on ``(text, 1 if toxic else 0)``. ``prior`` is the share of toxic documents to expect.

    Two thirds of the rows make the dictionaries, the rest calibrates.
    """
    toxic, ordinary = _dictionaries([r for i, r in enumerate(rows) if i % 3], size)
    distances = Distances(toxic, ordinary)
    held = rows[::3]
    labels = np.array([label for _, label in held], float)
    counts = np.array([_counts(text, distances) for text, _ in held]).reshape(len(held), TOP + 1)
    by = [counts[labels == label].sum(axis=0) for label in (0, 1)]
    says = np.log(((by[1] + 0.5) / (by[1].sum() + 5)) / ((by[0] + 0.5) / (by[0].sum() + 5)))
    says = np.maximum.accumulate(np.where(np.arange(TOP + 1) < 2, 0, np.maximum(says, 0)))
    x = np.array([_features(c, says) for c in counts]).reshape(len(held), 4)
    share = labels.mean() if len(labels) else 0.5
    importance = np.where(labels == 1, prior / max(share, 1e-9), (1 - prior) / max(1 - share, 1e-9))
    weights = np.zeros(4)
    for _ in range(30):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (labels - p)) - 0.1 * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
        weights = weights + np.linalg.solve(curve, slope)
    return Model(toxic, ordinary, says, weights)


def train(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 4000, max_chars: int = 20_000) -> Model:
    """Learn from up to ``per_class`` toxic and as many ordinary documents of at most ``max_chars`` characters.

    Only labelled rows for which ``usable`` (an expression over ``doc_id``) holds are read. The sample's size is fixed, so the
    model does not grow with the corpus; it is chosen by a hash of ``doc_id``. If all labels are of one kind, there is nothing to
    tell apart: every text then scores near that label, and 0 without any labels.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return Model(TAIL, TAIL, np.zeros(TOP + 1), np.array([30.0 if shares.get(1) else -30.0, 0, 0, 0]))
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)]
    ids = chosen[0].union(chosen[1])
    rows = texts(docs).where(F.length("text") <= max_chars).join(F.broadcast(ids), "doc_id").select("doc_id", "text", "toxic").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["text"]))
    return learn([(r["text"], r["toxic"]) for r in rows], shares[1] / (shares[0] + shares[1]))


def _score(model: Model):
    def run(batches):
        distances = Distances(model.toxic, model.ordinary)
        for batch in batches:
            scores = [model.score(_features(_counts(t, distances), model.says)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])
    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher is likelier toxic) for every whole text; null and empty texts have no evidence."""
    return on_workers(texts(docs)).mapInArrow(_score(model), "doc_id bigint, score double")
