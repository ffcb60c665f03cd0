"""Count the tokens of whole texts by byte-pair merging, without producing any token id.

A word starts as one symbol per byte. The neighbours that the tokenizer file ranks lowest merge first, and every merge
makes one symbol of two, so the count is the number of bytes less the number of merges. A heap hands out the lowest ranked
pair and a linked list keeps the symbols' neighbours, which takes ``n log n`` steps for a word of ``n`` bytes: one very
long word does not stall a task. Words repeat, so a worker remembers the counts of those it saw first, up to a bound in bytes.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.llm.common import on_workers, texts
from docingest.llm.tokens import slices


class MergeCounter:
    """Token counts by the merges of one ``tokenizers`` file (a BPE model behind any normalizer and splitter).

    The splitter must drop white space, and special tokens must match as they are written; else ``ValueError``.
    """

    def __init__(self, path: str, max_bytes: int = 256 << 20):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.end = model.get("end_of_word_suffix") or ""
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = file["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in special) or self._split(" \n"):
            raise ValueError(f"{path}: words can't be counted one by one")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in special) or r"(?!)")
        self.room = max_bytes
        self.known: dict[str, int] = {}

    def _split(self, text: str) -> list[str]:
        """The tokenizer's words of ``text``, one character for each byte."""
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word for word, _ in self.splitter.pre_tokenize_str(normal)]

    def merged(self, word: str) -> int:
        """The number of symbols left of ``word`` when no pair of neighbours can merge any more."""
        symbols = [*word[:-1], word[-1] + self.end]
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks = self.ranks
        heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        end = len(symbols)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j == end or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            count -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h))
        return count

    def _remember(self, text: str, count: int) -> int:
        size = sys.getsizeof(text) + 100  # with what a dictionary takes for an entry
        if size <= self.room:
            self.known[text] = count
            self.room -= size
        return count

    def _word(self, word: str) -> int:
        # A blank cannot stand in a piece, so it tells the splitter's words from pieces of text.
        key = " " + word
        got = self.known.get(key)
        return self._remember(key, self.merged(word)) if got is None else got

    def count(self, piece: str) -> int:
        """The number of tokens of ``piece``, a text without white space."""
        got = self.known.get(piece)
        if got is None:
            parts = self.special.split(piece)
            got = self._remember(piece, len(parts) - 1 + sum(self._word(w) for part in parts if part for w in self._split(part)))
        return got

    def counts(self, batch: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        lists = pc.ascii_split_whitespace(batch.cast(pa.large_string()))
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        each = np.fromiter(map(self.count, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        total = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy(zero_copy_only=False)])])
        ends = np.cumsum(sizes)
        return total[ends] - total[ends - sizes]


@functools.lru_cache(maxsize=1)
def counter(path: str) -> MergeCounter:
    """The counter of this process; a Python worker keeps its known words from task to task."""
    return MergeCounter(path)


def _count(tokenizer: str):
    def run(batches):
        for batch in batches:
            for part in slices(batch, max_bytes=2 << 20):
                size = pc.binary_length(part.column("text")).cast(pa.int64())
                count = pa.array(counter(tokenizer).counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, count], names=["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens) for every row of ``docs``.

    Counts are those of the tokenizer file without begin, end or added special tokens; the string of a special token
    inside a text is one token. Null and empty texts have 0 bytes and tokens. Repeated rows are counted each; other
    columns are ignored; an empty table gives no rows. Texts are not shuffled.
    """
    counted = on_workers(texts(docs)).mapInArrow(_count(tokenizer), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
