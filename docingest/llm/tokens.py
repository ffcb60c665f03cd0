"""Token ids of whole texts by a byte-level BPE tokenizer file, one encoding per distinct word.

Most of the time of a BPE tokenizer goes into words it has just seen. A space between two characters that are not
white space always starts a new token, so a text can be cut there, each distinct piece encoded once, and the ids
put together again: the result is the same as encoding the whole text. Texts of ASCII and Latin letters only are cut at
every token boundary that the tokenizer's own splitter would find, all of a batch at once. The string of a special token
inside a text is that token, as the library has it by default.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters that some regular expression engine counts as white space: a cut beside one of them is not safe.
BLANK = "\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u180e\\u2000-\\u200b\\u2028\\u2029\\u202f\\u205f\\u2060\\u3000\\ufeff"
SAFE_SPACE = re.compile(f"(?<=[^{BLANK}]) (?=[^{BLANK}])")
# The same characters in the syntax of Arrow's engine; a text without this pattern can be cut at every space.
UNSAFE_SPACE = ("(?:^|[\\s\\x0b\\x1c-\\x1f\\x{85}\\x{180e}\\x{200b}\\x{2060}\\x{feff}\\pZ]) "
                "|(?: (?:$|[\\s\\x0b\\x1c-\\x1f\\x{85}\\x{180e}\\x{200b}\\x{2060}\\x{feff}\\pZ]))")
# Words of ASCII and Latin letters only: their token boundaries follow from this pattern (the usual one of byte-level
# BPE files, restricted to these characters) without the tokenizer's slower general splitter.
LATIN = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u017f"
PLAIN_WORDS = re.compile(f"(?: [!-~{LATIN}][!-~\\n{LATIN}]*+)*+")
PLAIN_TOKEN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^ \\n0-9{LATIN}]+|[ \\n]+(?![^ \\n])|[ \\n]+")
# In Arrow's syntax: any character that plain texts do not have.
NOT_PLAIN = "[^ -~\\n\\x{c0}-\\x{d6}\\x{d8}-\\x{f6}\\x{f8}-\\x{17f}]"
# What PLAIN_TOKEN tells apart, by byte: white space 0, letters 1 (also every byte of a Latin letter beyond ASCII), digits 2, others 3.
KIND = np.array([0 if b in b" \n" else 1 if b > 127 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)
PROBE = " I'll say \u00c9t\u00e9, 12ab--c's\n\nx.\ny 'tis it's; x\u017f9 (a) $5.00"


def byte_alphabet() -> dict[int, str]:
    """The printable character by which byte-level BPE files write each byte."""
    kept = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def plain_token_starts(data: np.ndarray, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the matches of PLAIN_TOKEN begin in the UTF-8 bytes of plain texts, none empty, that lie one after the other."""
    kind = KIND[data]
    blank = kind == 0
    start = np.ones(len(data) + 1, bool)
    # A token begins where the kind changes, but takes one space before it along.
    start[1:-1] = (kind[1:] != kind[:-1]) & (blank[1:] | (data[:-1] != ord(" ")))
    start[:-2] |= blank[:-1] & ~blank[1:]
    last = ends - 1
    start[last] &= ~(blank[last] & blank[last - 1])  # white space at the end of a text stays together
    start[first] = True
    quote = np.flatnonzero((data == ord("'")) & start[:-1])
    room = ends[np.searchsorted(ends, quote, "right")] - quote
    a, b = (data[np.minimum(quote + i, len(data) - 1)] for i in (1, 2))
    one = (room > 1) & np.isin(a, list(b"stmd"))
    two = (room > 2) & (np.isin(a, list(b"rv")) & (b == ord("e")) | (a == ord("l")) & (b == ord("l")))
    start[quote[one | two] + 1] = False
    start[quote[one] + 2] = True
    start[quote[two] + 3] = True
    return np.flatnonzero(start[:-1])


def joined_ids(ids: list[bytes], index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the pieces that ``index`` names, in one array, and where each piece begins in it, with the end."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    return gathered(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[index], sizes[index])


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of ``flat`` one after the other, and where each begins, with the end."""
    ends = np.cumsum(sizes)
    out = flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
    return out, np.concatenate([[0], ends])


class Encoder:
    """Encodes many texts with one tokenizer file; remembers up to ``max_words`` encoded words and parts of words."""

    def __init__(self, path: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model  # every look at this attribute of the tokenizer makes a new object
        special = self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in special.values()):
            raise ValueError(f"{path}: special tokens must match as they are written")
        self.special = {t.content: array("I", [i]).tobytes() for i, t in special.items()}
        self.special_string = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.alphabet = byte_alphabet()
        # For many tokens at once; byte 0, which plain words never hold, becomes the line break between them.
        self.codes = np.array([ord("\n"), *(ord(self.alphabet[b]) for b in range(1, 256))], "<u2")
        self.plain = [t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(PROBE)] == [
            t.encode().decode("latin-1").translate(self.alphabet) for t in PLAIN_TOKEN.findall(PROBE)]

    def _room(self) -> int:
        return max(self.max_words - len(self.known) - len(self.parts), 0)

    def _token(self, token: str) -> bytes:
        """The ids of one pre-token, given in the byte alphabet, as unsigned 32-bit integers."""
        return array("I", [t.id for t in self.model.tokenize(token)]).tobytes()

    def _ids(self, piece: str) -> bytes:
        """The ids of any text as unsigned 32-bit integers."""
        split, ids, at = self.tokenizer.pre_tokenizer.pre_tokenize_str, [], 0
        for special in self.special_string.finditer(piece):
            ids += [*(self._token(t) for t, _ in split(piece[at:special.start()])), self.special[special[0]]]
            at = special.end()
        return b"".join([*ids, *(self._token(t) for t, _ in split(piece[at:]))])

    def _plain_tokens(self, tokens: list[str]) -> list[bytes]:
        """The ids of each of these pre-tokens of plain words; new ones are brought into the byte alphabet together."""
        ids = list(map(self.parts.get, tokens))
        missing = [i for i, got in enumerate(ids) if got is None]
        names = list(dict.fromkeys(tokens[i] for i in missing))
        written = self.codes[np.frombuffer("\0".join(names).encode(), np.uint8)].tobytes().decode("utf-16-le")
        new = dict(zip(names, map(self._token, written.split("\n"))))
        for i in missing:
            ids[i] = new[tokens[i]]
        self.parts.update(itertools.islice(new.items(), self._room()))
        return ids

    def _learn(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words`` with a space before it."""
        if not self.plain:
            return [self._ids(" " + w) for w in words]
        joined = " ".join(["", *words])
        # A piece may hold a space after a line break; it is not one plain word.
        if joined.count(" ") > len(words) or not PLAIN_WORDS.fullmatch(joined) or self.special_string.search(joined):
            plain = [" " not in w and PLAIN_WORDS.fullmatch(" " + w) is not None and not self.special_string.search(w) for w in words]
            known = iter(self._learn([w for w, p in zip(words, plain) if p]))
            return [next(known) if p else self._ids(" " + w) for w, p in zip(words, plain)]
        tokens = PLAIN_TOKEN.findall(joined)
        ids = self._plain_tokens(tokens)
        at = [i for i, token in enumerate(tokens) if token[0] == " "]
        return [ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip(at, [*at[1:], len(ids)])]

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces of all texts in order, and how many each text has. A piece that follows another lost its space."""
        unsafe = pc.match_substring_regex(texts, UNSAFE_SPACE)
        if pc.any(unsafe).as_py():
            lists = pa.array([SAFE_SPACE.split(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
        else:
            lists = pc.split_pattern(texts, " ")
        return lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and each text's number of ids."""
        texts = texts.cast(pa.large_string())
        plain = np.zeros(len(texts), bool)
        if self.plain:
            other = pc.or_(pc.match_substring_regex(texts, NOT_PLAIN), pc.equal(pc.binary_length(texts), 0))
            for special in self.special:
                other = pc.or_(other, pc.match_substring(texts, special))
            plain = ~other.to_numpy(zero_copy_only=False)
        ids, counts = self._encode_plain(texts.filter(pa.array(plain)))
        more, more_counts = self._encode_words(texts.filter(pa.array(~plain)))
        if not len(more_counts):
            return ids, counts
        sizes = np.concatenate([counts, more_counts])
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)]))
        return gathered(np.concatenate([ids, more]), (np.cumsum(sizes) - sizes)[order], sizes[order])[0], sizes[order]

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, for texts that are not empty and have plain characters and no special tokens only."""
        if not len(texts):
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int64)[texts.offset:][:len(texts) + 1]
        data, edges = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]
        starts = plain_token_starts(data, edges[:-1], edges[1:])
        tokens = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        coded = tokens.dictionary_encode()
        ids = self._plain_tokens(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        out, before = joined_ids(ids, coded.indices.to_numpy(zero_copy_only=False))
        return out, np.diff(before[np.searchsorted(starts, edges)])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, for any texts."""
        if not len(texts):
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        pieces, counts = self._pieces(texts)
        first = np.zeros(len(pieces), bool)
        first[np.cumsum(counts) - counts] = True
        coded = pieces.dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist()
        ids = list(map(self.known.get, words))
        new = [i for i, got in enumerate(ids) if got is None]
        for i, got in zip(new, self._learn([words[i] for i in new])):
            ids[i] = got
        self.known.update((words[i], ids[i]) for i in new[:self._room()])
        # The first piece of a text has no space before it and is encoded by itself.
        heads = [self._ids(w) for w in pieces.filter(pa.array(first)).to_pylist()]
        index[first] = len(ids) + np.arange(len(heads))
        ids += heads
        out, before = joined_ids(ids, index)
        text_ends = np.cumsum(counts)
        return out, before[text_ends] - before[text_ends - counts]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this process; a Python worker keeps its known words from task to task."""
    return Encoder(path)


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 2 << 20):
    """Runs of consecutive rows of ``batch`` with about ``max_bytes`` of text each, at least one row."""
    size = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(size) - size) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
