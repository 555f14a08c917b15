"""Token ids and counts against the public tokenizer libraries."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from skytrace.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [
    "", " ", "\n\n  a", "a  \n  b ", "don't I'LL 'S x'l", "12345 6.7", "aaaaaaaaaaaaaaaa", "naïve ΑΣ Σ İ",
    "日本語のテキスト", "😀😀 ‍ x", "a\u0085b\x1cc\x1d d", "é É", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "x" * 3000, " " * 700 + "y" + "\t" * 900, "!?" * 600, "word " * 2000, " 　 z",
]


def random_texts(n):
    rng = random.Random(5)
    pieces = ["the", " ", "  ", "\n", "'", "'ll", "ll", "é", "Z", "7", "42", "!", "...", "日本", "\t", "wörd", "s"]
    return ["".join(rng.choices(pieces, k=rng.randrange(1, 400))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken") as file:
        return file.read()


@pytest.fixture(scope="module")
def definition():
    with open(f"{FOLDER}/word_bpe_49k.json") as file:
        return file.read()


def test_ids_equal_the_library_for_any_chunking(ranks):
    own = byte_bpe.ByteVocabulary(ranks)
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for text in ODD_TEXTS + random_texts(300):
        expected = library.encode_ordinary(text)
        assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == expected
        for chunk, overlap in ((40, 10), (7, 5), (300, 30)):
            parts = byte_bpe.pretokens(text, own.pattern, chunk, overlap)
            assert [p for part in parts for p in part] == own.pattern.findall(text), (text, chunk)


def test_round_trip_of_a_table(spark, ranks):
    texts = [None, *ODD_TEXTS]
    rows = [(i // 2, t, b"x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.raw)) for r in got) == sorted((i, (t or "").encode()) for i, t, _ in rows)
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_counts_equal_the_library(spark, definition):
    library = Tokenizer.from_str(definition)
    texts = ODD_TEXTS + random_texts(200)
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(0, None, -1), (None, "a", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, definition).collect()
    expected = [(i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                for i, t, _ in rows]
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == sorted(expected)


def test_every_character_counts_as_in_the_library(definition):
    library, own = Tokenizer.from_str(definition), token_counts.WordVocabulary(definition)
    for first in range(0, 0x32400, 0x400):
        texts = [f"a{chr(c)} {chr(c)}b" for c in range(first, first + 0x400) if not 0xD800 <= c < 0xE000]
        expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
        found = [own.pretokens(t)[0] for t in texts]
        words = list({w for text in found for w in text})
        counts = dict(zip(words, own.count(words).tolist()))
        got = [sum(map(counts.__getitem__, text)) for text in found]
        assert got == expected, [hex(ord(t[1])) for t, a, b in zip(texts, got, expected) if a != b]


def test_very_long_words(definition):
    library, own = Tokenizer.from_str(definition), token_counts.WordVocabulary(definition)
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=n)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "a", "éa日")
             for n in (999, 1000, 1001, 5000)]
    words.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)))
    start = time.process_time()
    got = own.count(words).tolist()
    assert time.process_time() - start < 5
    assert got == [len(library.encode(w, add_special_tokens=False).ids) for w in words]
