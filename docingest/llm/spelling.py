"""Group spelling variants: words one edit apart, each led to a much more frequent neighbour.

The words are compared as a sorted list. Words next to each other share a prefix, and so the rows of their edit matrix up
to it: a row is worked out once for the whole range of words that share it, only in the band where one edit can end, and a
range whose row exceeds one edit everywhere is skipped with all its words. Numpy does this for all words of many lists at once.

No task needs the whole list. Two words one edit apart are equal before the edit and after it. So each word goes to a list
of words with an equal first half, where edits lie in the second, and to one with an equal second half. Lists that are
still crowded are divided in the same way, down to single letters, where the alphabet bounds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.llm.chunks import spread
from docingest.llm.common import checkpointed, on_workers, shuffle_partitions

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
LIST = ["shorter", "low", "high", "head", "tail"]
FAR = 2  # stands for every distance over one


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: runs of Latin letters in ``text`` with A to Z in lower case, by their number of occurrences."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _listed(shorter: Column, low: Column, high: Column) -> Column:
    """The list for pairs whose shorter word has ``shorter`` letters and whose edit lies at ``low`` or later, before ``high``."""
    tail = F.greatest(shorter - high, F.lit(0))
    return F.struct(shorter.alias("shorter"), low.alias("low"), high.alias("high"), F.substring("word", F.lit(1), low).alias("head"),
                    F.when(tail > 0, F.substring("word", F.length("word") - tail + 1, tail)).otherwise("").alias("tail"))


def _halves(words: DataFrame) -> DataFrame:
    """Divide the places where an edit may lie, ``low`` to ``high``, in two, each with its own list."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    lists = F.array(_listed(F.col("shorter"), F.col("low"), middle), _listed(F.col("shorter"), middle, F.col("high")))
    return words.withColumn("list", F.explode(lists)).select("word", "n", "list.*")


def lists(words: DataFrame, min_length: int, crowded: int) -> DataFrame:
    """Each word of ``word, n`` with all its lists; those with over ``crowded`` words are divided as long as they can be."""
    length = F.length("word")
    shorter = F.explode(F.when(length > min_length, F.array(length, length - 1)).otherwise(F.array(length)))
    rows = words.select("word", "n", shorter.alias("shorter")).withColumn("low", F.lit(0)).withColumn("high", F.col("shorter") + 1)
    rows, done = _halves(rows), None
    while True:
        full = checkpointed(rows.groupBy(LIST).agg(F.count("*").alias("size")).where((F.col("size") > crowded) & (F.col("high") - F.col("low") > 1)).drop("size"))
        if full.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(full, LIST, "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = checkpointed(_halves(rows.join(full, LIST, "left_semi")))


def near_words(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, group: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs, both ways, of words one edit apart in the same list.

    Word ``i`` is ``letters[starts[i]:][:sizes[i]]``. Words of a list (``group``) stand together and sorted. ``bounds`` holds
    ``shorter``, ``low`` and ``high`` of each word's list; pairs that belong to another list are left to it.
    """
    n = len(starts)
    letters = np.append(letters, 0)

    def letter(word: np.ndarray, place) -> np.ndarray:
        return np.where(place < sizes[word], letters[np.minimum(starts[word] + place, len(letters) - 1)], 0)

    # How many letters each word shares with the one before it in its list.
    prefix, open_ = np.zeros(n, np.int64), np.flatnonzero(np.diff(group, prepend=-1) == 0)
    depth = 0
    while len(open_):
        open_ = open_[(letter(open_, depth) == letter(open_ - 1, depth)) & (depth < sizes[open_])]
        prefix[open_] += 1
        depth += 1
    by_prefix = np.lexsort((np.arange(n), prefix))
    edges = np.searchsorted(prefix[by_prefix], np.arange(prefix.max(initial=0) + 2))
    first = np.searchsorted(group, group)
    last = np.searchsorted(group, group, "right")

    # A state: a word, a range of the list whose words share ``depth`` letters, the matrix row's three cells in the band, and
    # how many letters the word and the range share from the start.
    word = np.flatnonzero(last - first > 1)
    begin, end = first[word], last[word]
    rows = np.tile(np.array([[FAR], [0], [1]], np.int8), len(word))
    same = np.zeros(len(word), np.int64)
    found, depth = [], 0
    while len(word):
        # The range's first word may end here: then its distance is final.
        over = sizes[begin] == depth
        at = sizes[word] - depth + 1
        hit = over & (at >= 0) & (at <= 2)
        hit[hit] = rows[at[hit], np.flatnonzero(hit)] == 1
        hit[hit] = (np.minimum(sizes[word[hit]], depth) == bounds[0, word[hit]]) & (same[hit] >= bounds[1, word[hit]]) & (same[hit] < bounds[2, word[hit]])
        found.append((word[hit], begin[hit]))
        begin = begin + over
        # Divide ranges where their next letter changes.
        places = by_prefix[edges[depth]:edges[depth + 1]] if depth + 1 < len(edges) else by_prefix[:0]
        a, b = np.searchsorted(places, begin, "right"), np.searchsorted(places, end)
        more = np.where(begin < end, np.maximum(b - a, 0) + 1, 0)
        state = np.repeat(np.arange(len(word)), more)
        own = np.arange(len(state)) - np.repeat(np.cumsum(more) - more, more)
        cut = np.append(places, n)
        begin, end = (np.where(own == 0, begin[state], cut[np.minimum(a[state] + own - 1, len(places))]),
                      np.where(own == more[state] - 1, end[state], cut[np.minimum(a[state] + own, len(places))]))
        word, rows, same = word[state], rows[:, state], same[state]
        # The next row of the matrix: one more letter of the range against the word's letters around it.
        new = letter(begin, depth)
        left = np.full(len(word), FAR, np.int8)
        cells = []
        for k in range(3):
            place = depth + k  # letters of the word that this cell covers
            apart = np.where((letter(word, place - 1) == new) if place else False, 0, 1)
            above = rows[k + 1] if k < 2 else FAR
            left = np.minimum(np.minimum(rows[k] + apart, above + 1), np.minimum(left + 1, FAR))
            left = np.where(place <= sizes[word], left, FAR).astype(np.int8)
            cells.append(left)
        rows, depth = np.stack(cells), depth + 1
        same = np.where(rows[1] == 0, depth, same)
        kept = (rows.min(axis=0) <= 1) & (same < bounds[2, word])
        word, begin, end, rows, same = word[kept], begin[kept], end[kept], rows[:, kept], same[kept]
    return np.concatenate([f[0] for f in found] or [word]), np.concatenate([f[1] for f in found] or [word])


NEAR = "word string, n bigint, n_near bigint, form_n bigint, form string"


def _compare(lists: pa.Table) -> pa.RecordBatch:
    """For each word with near words in these whole lists: their number and the most frequent, the first of equal ones."""
    words = lists.column("word").combine_chunks()
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    count = lists.column("n").to_numpy()
    pairs = near_words(letters, np.cumsum(sizes) - sizes, sizes, _groups(lists), np.stack([lists.column(c).to_numpy() for c in LIST[:3]]))
    order = np.lexsort((pairs[1], -count[pairs[1]], pairs[0]))
    own, near = pairs[0][order], pairs[1][order]
    at = np.flatnonzero(np.diff(own, prepend=-1))
    columns = [words.take(pa.array(own[at])), pa.array(count[own[at]]), pa.array(np.diff(np.append(at, len(own)))), pa.array(count[near[at]]), words.take(pa.array(near[at]))]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in NEAR.split(", ")])


def _groups(lists: pa.Table) -> np.ndarray:
    """Number the lists of sorted rows."""
    new = np.zeros(lists.num_rows, bool)
    for name in LIST:
        column = lists.column(name).combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(new)


def _near(rows_at_once: int = 20_000):
    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= rows_at_once:
                table = pa.Table.from_batches(waiting)
                group = _groups(table)
                whole = int(np.searchsorted(group, group[-1]))  # the last list may go on in the next batch
                for a, b in _parts(group[:whole], rows_at_once):
                    yield _compare(table.slice(a, b - a))
                waiting, size = table.slice(whole).to_batches(), table.num_rows - whole
        if size:
            yield _compare(pa.Table.from_batches(waiting))
    return run


def _parts(group: np.ndarray, rows: int):
    """Runs of whole groups with about ``rows`` rows each."""
    a = 0
    while a < len(group):
        b = int(np.searchsorted(group, group[min(a + rows, len(group)) - 1], "right"))
        yield a, b
        a = b


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: the last word that following forms leads to. Steps double every round."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps = checkpointed(steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def variants(words: DataFrame, min_length: int, ratio: float = 2.0, crowded: int = 20_000) -> DataFrame:
    """Lead every word of ``word, n`` to its likely standard spelling.

    Near words differ by one inserted, deleted or replaced code point; ``n_near`` counts them. ``form`` is the near word of
    largest ``n`` (``form_n``), the first in code-point order of equal ones, if that is at least ``ratio`` times the word's own,
    else null. ``root`` is where following forms ends, the word itself if it has none.

    ``word`` must be unique and not null, with ``min_length`` code points at least, and ``ratio`` over 1. No words give no rows.
    """
    words = checkpointed(words.select("word", F.col("n").cast("bigint")))
    parts = shuffle_partitions(words.sparkSession)
    listed = lists(words, min_length, crowded).repartition(parts, *LIST).sortWithinPartitions(*LIST, "word")
    near = on_workers(listed).mapInArrow(_near(), NEAR)
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("bigint").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    near = near.unionByName(alone).groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.form"))
    near = checkpointed(near.select("word", form.alias("form"), "n", "n_near", F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")))
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """:func:`variants` of the words in whole ``text`` values of ``docs``.

    Words are runs of Latin letters (up to U+00FF) with A to Z in lower case, of ``min_length`` code points and
    ``min_count`` occurrences at least. Null and empty texts have no words; repeated rows count each time; other columns
    are ignored.
    """
    return variants(word_counts(docs, min_length, min_count), min_length)
