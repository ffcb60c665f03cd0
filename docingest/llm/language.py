"""Language identification by a linear-chain conditional random field over words.

Each word has features: its beginnings and endings, its letter pairs and triples, and the learned lexicons that hold
it. Their weights say how well it suits each language; learned transitions say how readily a text changes language
between two words. Forward-backward then gives each word's probabilities in the light of the whole text, so that
passages in another language are labelled as such. A document's language is the one with most words. Longer runs of letters, as
in scripts without spaces, are labelled in pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docingest.llm.common import on_workers, release_memory, texts
from docingest.llm.tokens import slices

WORD = re.compile(r"[^\W\d_]{1,24}")
BUCKETS = 1 << 17
UNKNOWN = "und"


def words(text: str | None) -> list[str]:
    """Runs of letters, in lower case, in pieces of at most 24."""
    found = WORD.findall((text or "").lower())
    return found if (text or "").isascii() else [w for w in found if any(map(str.isalpha, w))]


def _crc_table() -> np.ndarray:
    """The CRC-32 of each single byte, without the inversions at both ends."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(0xEDB88320)
    return table


CRC = _crc_table()


def features(vocabulary: list[str], lexicon: dict[str, int], n_langs: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, word after word, and how many each word has.

    A word has the lexicons that hold it, then its distinct letter pairs and triples and its first and last four and five
    letters, numbered by their CRC-32. ``^`` and ``$`` mark its ends. The letters of all words are hashed together.
    """
    data = np.frombuffer("".join(f"^{w}$" for w in vocabulary).encode(), np.uint8)
    start = np.flatnonzero(data & 0xC0 != 0x80)
    width = np.diff(start, append=len(data))
    sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[owner] - np.arange(len(owner))

    def keys(at: np.ndarray, n: int) -> np.ndarray:
        crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
        for letter in range(n):
            first, bytes_of = start[at + letter], width[at + letter]
            crc = CRC[(crc ^ data[first]) & 0xFF] ^ crc >> 8
            for byte in range(1, int(bytes_of.max(initial=1))):
                more = np.flatnonzero(bytes_of > byte)
                crc[more] = CRC[(crc[more] ^ data[first[more] + byte]) & 0xFF] ^ crc[more] >> 8
        return owner[at] << 33 | 1 << 32 | (~crc).astype(np.int64)

    known = [i << 33 | lang for i, w in enumerate(vocabulary) if (own := lexicon.get(w)) for lang in range(n_langs) if own >> lang & 1]
    found = [np.array(known, np.int64)] + [keys(np.flatnonzero(left >= n), n) for n in (2, 3)]
    for n in (4, 5):
        stop = ends[sizes >= n]
        found += [keys(stop - sizes[sizes >= n], n), keys(stop - n, n)]
    distinct = np.sort(np.concatenate(found))
    distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])[:len(distinct)]]
    number = distinct & (1 << 33) - 1
    return (np.where(number >> 32, n_langs + (number & 0xFFFFFFFF) % BUCKETS, number),
            np.bincount(distinct >> 33, minlength=len(vocabulary)))


def passes(emit: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward and the backward states of all positions of many sequences at once, each scaled to a sum of 1.

    ``emit`` holds the positive label scores of all positions, sequence after sequence; ``change`` the transition scores.
    """
    order = np.argsort(-lengths, kind="stable")
    sizes, start = lengths[order], (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    # All first positions stand together, then all second ones, and so on, the longest sequences first.
    edges = np.append(0, np.cumsum(active))
    step = np.repeat(np.arange(len(active)), active)
    at = start[np.arange(len(step)) - edges[step]] + step
    own, edges = emit[at].astype(float), edges.tolist()
    ahead, back = own.copy(), np.ones(own.shape)
    # A state shrinks with each step; scaling every eighth one keeps it far from the least number.
    for t, (a, b) in enumerate(zip(edges, edges[1:])):
        if t:
            ahead[a:b] *= ahead[before:before + b - a] @ change
        if t % 8 == 0:
            ahead[a:b] /= ahead[a:b].sum(axis=1, keepdims=True)
        before = a
    for t in range(len(edges) - 3, -1, -1):
        a, b, c = edges[t:t + 3]
        state = (own[b:c] * back[b:c]) @ change.T
        back[a:a + c - b] = state if t % 8 else state / state.sum(axis=1, keepdims=True)
    forward, backward = np.empty(own.shape), np.empty(own.shape)
    forward[at] = ahead / ahead.sum(axis=1, keepdims=True)
    backward[at] = back / back.sum(axis=1, keepdims=True)
    return forward, backward


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Each position's probability of each label."""
    both = forward * backward
    both /= both.sum(axis=1, keepdims=True)
    return both


def pair_marginals(emit: np.ndarray, forward: np.ndarray, backward: np.ndarray, change: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The probability of each pair of labels at the positions ``at`` and right after them."""
    pair = forward[at][:, :, None] * change * (emit[at + 1] * backward[at + 1])[:, None, :]
    return pair / pair.sum(axis=(1, 2), keepdims=True)


@dataclass
class Model:
    """Languages, their lexicons as bit masks, feature weights and transition scores (logarithms)."""

    langs: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    change: np.ndarray

    def scores(self, vocabulary: list[str]) -> np.ndarray:
        """Label scores of distinct words, as logarithms."""
        out = np.empty((len(vocabulary), len(self.langs)), np.float32)
        for a in range(0, len(vocabulary), 8192):  # features take far more room than the scores
            flat, sizes = features(vocabulary[a:a + 8192], self.lexicon, len(self.langs))
            out[a:a + 8192] = np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes, axis=0)
        return out


class Tagger:
    """Labels words with a model; remembers the scores of up to ``max_words`` words."""

    def __init__(self, model: Model, max_words: int = 150_000):
        self.model, self.max_words = model, max_words
        self.place: dict[str, int] = {}
        self.known = np.empty((0, len(model.langs)), np.float32)

    def __call__(self, documents: list[list[str]]) -> np.ndarray:
        """Each word's language probabilities, document after document."""
        if len(self.place) > self.max_words:
            self.place, self.known = {}, self.known[:0]
        flat = [w for d in documents for w in d]
        new = list(dict.fromkeys(w for w in flat if w not in self.place))
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        scores = self.model.scores(new)
        self.known = np.concatenate([self.known, np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0))]) if new else self.known
        at = np.fromiter(map(self.place.__getitem__, flat), np.int64, len(flat))
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        return marginals(*passes(self.known[at], lengths, np.exp(self.model.change)))


def learn(rows: list[tuple[str, str]], rounds: int = 6, seed: int = 1) -> Model:
    """Train on ``(text, language)``: half of the texts fill the lexicons, the other half fits the weights.

    Training sequences are spliced from passages in different languages, so that changes of language occur in them.
    """
    langs = sorted({lang for _, lang in rows})
    number, rng = {lang: i for i, lang in enumerate(langs)}, np.random.default_rng(seed)
    counts = [Counter() for _ in langs]
    passages = []
    turn = Counter()
    for text, lang in rows:
        found = words(text)
        turn[lang] += 1
        if turn[lang] % 2:
            counts[number[lang]].update(found)
        else:
            cuts = np.cumsum(rng.geometric(1 / 25, len(found) // 25 + 1))
            passages += [(found[a:b], number[lang]) for a, b in zip([0, *cuts], [*cuts, len(found)]) if found[a:b]]
    lexicon: dict[str, int] = {}
    for i, own in enumerate(counts):
        for w, n in own.items():
            if n > 1:
                lexicon[w] = lexicon.get(w, 0) | 1 << i
    model = Model(langs, lexicon, np.zeros((len(langs) + BUCKETS, len(langs))), np.eye(len(langs)))
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for p, _ in passages for w in p))}
    numbers, sizes = features(list(vocabulary), lexicon, len(langs))
    rows_of = np.split(numbers, np.cumsum(sizes)[:-1])
    squares, squares_change = np.full(model.weights.shape, 1e-6), np.full(model.change.shape, 1e-6)
    for _ in range(rounds):
        rng.shuffle(passages)
        for a in range(0, len(passages), 240):
            batch = [passages[a + i:a + i + 4] for i in range(0, min(240, len(passages) - a), 4)]
            at = np.array([vocabulary[w] for s in batch for p, _ in s for w in p])
            label = np.array([lang for s in batch for p, lang in s for _ in p])
            lengths = np.array([sum(len(p) for p, _ in s) for s in batch])
            used, where = np.unique(at, return_inverse=True)
            sizes = np.array([len(rows_of[u]) for u in used])
            flat = np.concatenate([rows_of[u] for u in used])
            scores = np.add.reduceat(model.weights[flat], np.cumsum(sizes) - sizes, axis=0)
            emit = np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -30, 0))[where]
            change = np.exp(model.change)
            states = passes(emit, lengths, change)
            p = marginals(*states)
            truth = np.eye(len(langs))[label]
            slope = np.zeros((len(used), len(langs)))
            np.add.at(slope, where, truth - p)
            touched, back = np.unique(flat, return_inverse=True)
            step = np.zeros((len(touched), len(langs)))
            np.add.at(step, back, np.repeat(slope, sizes, axis=0))
            squares[touched] += step ** 2
            model.weights[touched] += 0.3 * step / np.sqrt(squares[touched])
            inner = np.ones(len(at), bool)
            inner[np.cumsum(lengths) - 1] = False
            i = np.flatnonzero(inner)
            step = (truth[i][:, :, None] * truth[i + 1][:, None, :] - pair_marginals(emit, *states, change, i)).sum(axis=0)
            squares_change += step ** 2
            model.change += 0.1 * step / np.sqrt(squares_change)
    return model


def train(docs: DataFrame, usable: Column, per_language: int = 400, max_rows: int = 80_000, max_chars: int = 20_000) -> Model:
    """Learn every language in ``lang`` from up to ``per_language`` of its documents, ``max_rows`` in all but one for each language.

    Only rows for which ``usable`` (an expression over ``doc_id``) holds are read. Documents are chosen by a hash of ``doc_id``, and
    so is the passage of ``max_chars`` characters that stands for a longer text. The sample's size is fixed, so the
    model does not grow with the corpus.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = max(1, min(per_language, max_rows // max(1, known.select("lang").distinct().count())))
    # Ranks are limited before they are shuffled, so a language that most documents have is not gathered in one task.
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= share).select("doc_id", "lang").distinct()
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring("text", start, F.lit(max_chars)).alias("text")
    rows = known.join(F.broadcast(ids), ["doc_id", "lang"]).select("doc_id", passage, "lang").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["text"]))
    return learn([(r["text"], r["lang"]) for r in rows])


def _identify(model: Model, columns: list[str]):
    def run(batches):
        release_memory()
        tagger = Tagger(model)
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 20):
                documents = [words(t) for t in part.column("text").to_pylist()]
                names, scores, changes = [], [], []
                if model.langs:
                    p, ends = tagger(documents), np.cumsum([len(d) for d in documents])
                    best = p.argmax(axis=1)
                for i, d in enumerate(documents):
                    if d and model.langs:
                        own = slice(ends[i] - len(d), ends[i])
                        share = p[own].mean(axis=0)
                        names.append(model.langs[share.argmax()])
                        scores.append(float(min(share.max(), 1.0)))
                        changes.append(int((np.diff(best[own]) != 0).sum()))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        changes.append(0)
                found = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(changes, pa.int32())]
                kept = [part.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, *found], names=[*columns, "lang_pred", "score", "n_changes"])
    return run


def identify(docs: DataFrame, model: Model, *columns: str) -> DataFrame:
    """``doc_id, lang_pred, score, n_changes`` for every whole text, with ``columns`` of ``docs`` in place of ``doc_id`` if named.

    ``score`` is the share of words in the predicted language, ``n_changes`` counts changes of language between words.
    Texts that are null or have no letter get ``und`` and 0; so does every text if nothing could be learned. Repeated rows are
    judged each; an empty table gives no rows.
    """
    rows = docs.select(*columns) if columns else texts(docs)
    kept = list(columns) or ["doc_id"]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return on_workers(rows).mapInArrow(_identify(model, kept), schema + ", lang_pred string, score double, n_changes int")
