"""Word-wise encoding, token files and packing against plain encodings of whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docingest.llm import language, packing, simhash
from docingest.llm.token_files import TokenFile, pack_ids, token_file_digest
from docingest.llm.tokens import Encoder, encoder, tokenizer_path

# Made up for the tests: odd white space, scripts, contractions and a special token's own string.
ODD = ["", " ", "  ", "a", "a  b", " a", "a ", "a \n b", "x\n\n  y", " \n ", "hello's it's", "été  là", "日本語 テスト  x",
       "<|endoftext|> hi", "a <|endoftext|><|endoftext|>b c<|endoftext|> <|endoftext|", "\x1c a", "a \x85b", "tab\t x", " ​ x", "a\n", "     x   ", "I'll 'LL don't 12ab ½ ³", "w " * 3000, "<|endoftext|>" * 2000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def frame(spark, texts):
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, start string")


def test_words_encode_as_whole_texts(plain):
    ids, counts = Encoder(tokenizer_path()).encode(pa.array(ODD))
    got = np.split(ids, np.cumsum(counts)[:-1])
    assert [g.tolist() + [2] for g in got] == [plain(t) for t in ODD]


def test_parts_of_new_words_are_encoded_once(plain):
    text = "x thinble. thinble, thinble; \u00e9tenthin\nthinble \u00e9tenthin!"
    coder, seen = Encoder(tokenizer_path(), max_words=0), []  # remembers nothing from one call to the next
    encode_token = coder._token
    coder._token = lambda token: seen.append(token) or encode_token(token)
    for _ in range(2):
        assert coder.encode(pa.array([text]))[0].tolist() + [2] == plain(text)
        assert seen.count("\u0120thinble") == 1 and seen.count("\u0120\u00c3\u00a9tenthin") == 1
        seen.clear()
    coder.max_words = 100
    for t in (text, text + " thinble!"):  # the last word is new, but all its parts are known
        assert coder.encode(pa.array([t]))[0].tolist() + [2] == plain(t)


def test_line_breaks_before_a_space_keep_the_words_after_them(plain):
    texts = ["\u65e5 one two\n three four", "\u65e5 one two\n three", "x one two\n three four"]
    ids, counts = Encoder(tokenizer_path()).encode(pa.array(texts))
    assert [g.tolist() + [2] for g in np.split(ids, np.cumsum(counts)[:-1])] == [plain(t) for t in texts]


def test_random_texts_encode_as_the_library_does(plain):
    rng, coder = np.random.default_rng(8), Encoder(tokenizer_path(), max_words=300)
    # Made up for the test: apostrophes, white space and kinds of characters in any order, with and without rare scripts.
    signs = ["'", "'", "s", "t", "re", "ve", "ll", "m", "d", "l", " ", " ", "\n", "a", "B", "\u00e9", "\u017f", "1", "23", ".", "$", "\u00d7", "\u65e5", "\t", "<|endoftext|>"]
    for n in [21, 21, 21, len(signs)] * 10:
        texts = ["".join(rng.choice(signs[:n], rng.integers(0, 14))) for _ in range(100)]
        ids, counts = coder.encode(pa.array(["", *texts])[1:])
        assert [g.tolist() + [2] for g in np.split(ids, np.cumsum(counts)[:-1])] == [plain(t) for t in texts]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_packed_ids_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.where(rng.random(n) < 0.05, rng.integers(0, 2**32, n), rng.integers(40, 900, n)).astype(np.uint32)
    file = TokenFile(pack_ids(np.array([7]), np.array([n]), ids))
    assert np.array_equal(file.read_ids(0, n), ids)
    assert np.array_equal(file.read_ids(n // 3, n // 2), ids[n // 3:n // 2])


def test_token_files_read_back(spark, plain):
    texts = [*ODD, None]
    got = {r.doc_id: r for r in token_file_digest(frame(spark, texts), tokenizer_path(), 2).collect()}
    start = 0
    for i, t in enumerate(texts):
        ids = plain(t)
        r = got.pop(i * 3)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got
    assert token_file_digest(frame(spark, []), tokenizer_path(), 2).count() == 0


def test_fullest_combination_is_the_best():
    rng = np.random.default_rng(5)
    for _ in range(200):
        counts = {int(k): int(rng.integers(1, 4)) for k in rng.choice(np.arange(1, 30), 5, replace=False)}
        chosen = packing.fullest(counts, 40)
        assert all(n <= counts[k] for k, n in chosen.items()) and max(chosen) == max(counts)
        totals = {max(counts)}
        rest = [k for k, n in counts.items() for _ in range(n - (k == max(counts)))]
        for k in rest:
            totals |= {t + k for t in totals if t + k <= 40}
        assert sum(k * n for k, n in chosen.items()) == max(totals)


def test_short_pieces_are_kept_for_later_gaps():
    counts = {624: 1000, 574: 1000, 400: 1000, 50: 9000}
    places = packing.plan(counts, 1024)
    assert 1 + max(first + (counts[length] - rank - 1) // n for length, rows in places.items() for rank, n, first, _ in rows[-1:]) == 2000


def test_packing_keeps_every_id_once_and_gapless(spark, plain):
    texts = [*ODD, None, *["word " * k for k in range(60)], *["same text"] * 50]
    got = packing.pack(packing.pieces(frame(spark, texts), tokenizer_path(), 2, 64), 64).toPandas()
    for i, t in enumerate(texts):
        own = got[got.doc_id == i * 3].sort_values("piece")
        ids, at = plain(t), 0
        assert own.piece.tolist() == list(range(len(own))) and (own.length[own.piece > 0] == 64).all()
        for r in own.itertuples():
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert (own.length.cumsum() - own.length).tolist() == own.offset.tolist() and own.length.sum() <= 64
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 64) + 2
    assert packing.pack(packing.pieces(frame(spark, []), tokenizer_path(), 2, 64), 64).count() == 0


def test_other_work_in_the_same_worker_lets_go_of_the_tokenizer():
    texts = pa.record_batch({"doc_id": [1, 2], "text": ["some words", ""]})
    for work in (simhash._fingerprints(4), language._identify(language.learn([]), ["doc_id"])):
        encoder(tokenizer_path()).encode(texts.column("text"))
        assert [b.num_rows for b in work(iter([texts]))] == [2]
        assert encoder.cache_info().currsize == 0
