"""Token counts by merging against the ids that the tokenizers library gives."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docingest.llm.token_counts import MergeCounter, count_tokens
from docingest.llm.tokens import tokenizer_path

# Made up for the tests: odd white space, scripts, contractions and the special tokens' own strings.
ODD = ["", " ", "a", " a  b\n", "hello's it's DON'T we'll 'S", "été  Là ét", "日本語 テスト", "ΟΔΟΣ. İI", "½³12ab", "\x1ca\x1fb \x85c\xa0d​e",
       "<|endoftext|> hi", "a<|startoftext|><|endoftext|>b <|ENDOFTEXT|>", "́ ́a", "x\x00y", "👨‍👩", "a" * 50_000, "ab" * 9000 + "!?" * 900, "word " * 9000]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(name="word_bpe_49k.json")


def expected(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_counts_equal_the_library(path, max_bytes):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abcdeABC'sdltrevm 019.,!?-\n\t́éаא一😀\x85 <|>") for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    assert MergeCounter(path, max_bytes).counts(pa.array(texts)).tolist() == expected(path, texts)


def test_tables_with_nulls_repeats_and_no_rows(spark, path):
    texts = [*ODD, None, "same text", "same text"]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    got = sorted(tuple(r) for r in count_tokens(docs.na.fill(0, ["doc_id"]), path, 3).collect())
    assert got == [(i, len((t or "").encode()), n, n > 3) for i, (t, n) in enumerate(zip(texts, expected(path, texts)))]
    assert count_tokens(docs, path, 3).where("doc_id is null").count() == 1
    assert count_tokens(docs.limit(0), path, 3).count() == 0


def test_files_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        MergeCounter(tokenizer_path(name="byte_bpe_50k.json"))
