"""Byte-level BPE: encoding by overlapping chunks, and decoding.

A text is cut into chunks that overlap.  Each chunk is split into pre-tokens
by itself, whatever stands before it, so chunks do not wait for each other
and a long text never needs more memory than its chunks.  A chunk that starts
inside a word splits its first words wrongly, but soon it has a boundary where
the chunk before has one too.  From there on both agree, because the pattern
never looks back; that is where the chunks are stitched together.  A chunk
pair without such a place, as in a word longer than the overlap, is split
again as one.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from skytrace.llm.text import slices, utf8

# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 1 << 8
LOOKAHEAD = 2                # characters after a pre-token on which its end can depend
REMEMBERED = 150_000         # pre-tokens whose ids a task keeps


def compiled(pattern: str) -> regex.Pattern:
    """The pattern with white space as Unicode defines it, without the separators 1C to 1F."""
    return regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                         .replace(r"\s", r"\p{White_Space}"))


def chunk_ends(text: str, start: int, stop: int, pattern: regex.Pattern) -> list[int]:
    """Where the pre-tokens of ``text[start:stop]`` end, as far as the text after it cannot change that."""
    ends = [m.end() for m in pattern.finditer(text, start, stop)]
    if stop < len(text):
        del ends[bisect_left(ends, stop - LOOKAHEAD + 1):]
    return ends


def pretokens(text: str, pattern: regex.Pattern, chunk: int = CHUNK_CHARS,
              overlap: int = OVERLAP_CHARS) -> Iterator[list[str]]:
    """The pre-tokens of a text in order, one list for each stitched chunk."""
    if len(text) <= chunk + overlap:
        yield pattern.findall(text)
        return
    done, start, stop = 0, 0, chunk + overlap
    ends = chunk_ends(text, start, stop, pattern)
    while stop < len(text):
        after, stop = stop - overlap, min(stop + chunk, len(text))
        more = chunk_ends(text, after, stop, pattern)
        boundaries = {after, *more}
        meet = next((e for e in ends[bisect_left(ends, after):] if e in boundaries), None)
        if meet is None:
            # no common boundary: go on from the last sure one, over both chunks
            sure = ends[-1] if ends else done
            yield _cut(text, done, ends)
            done, ends = sure, chunk_ends(text, sure, stop, pattern)
        else:
            yield _cut(text, done, ends[:bisect_left(ends, meet) + 1])
            done, ends = meet, more[bisect_left(more, meet + 1):]
    yield _cut(text, done, ends)


def _cut(text: str, start: int, ends: list[int]) -> list[str]:
    return [text[a:b] for a, b in zip([start, *ends], ends)]


class ByteVocabulary(dict):
    """Ranks of byte strings, and the ids of pre-tokens met so far as little-endian 32-bit numbers."""

    def __init__(self, ranks: str, pattern: str = PATTERN) -> None:
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = compiled(pattern)

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """Merges one whole pre-token; texts are split before."""
        return tiktoken.Encoding("pretoken", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def __missing__(self, pretoken: str) -> bytes:
        ids = np.array(self.merger.encode_ordinary(pretoken), dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[pretoken] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit numbers."""
        return b"".join(b"".join(map(self.__getitem__, found)) for found in pretokens(text, self.pattern))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _vocabulary(ranks: str) -> ByteVocabulary:
    """One vocabulary for all tasks that a Python worker runs in turn."""
    return ByteVocabulary(ranks)


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``ids``, the token ids as a binary of little-endian 32-bit numbers.

    ``ranks`` is the text of a rank file: a base64 byte string and its rank on
    each line.  No special tokens are added or recognised.  Null and empty
    texts have no ids.  Repeated ids are encoded each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = [vocabulary.encode((t or b"").decode()) for t in utf8(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])
        vocabulary.clear()                       # the worker may serve other steps next

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids binary")


def decode(encoded: DataFrame, ranks: str, id_col: str = "doc_id") -> DataFrame:
    """The reverse of ``encode``: the input's rows with ``raw``, the bytes of their text, beside ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            for part in slices(batch):
                raw = [vocabulary.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(raw, pa.binary())],
                                                 names=[id_col, "ids", "raw"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {id_type}, ids binary, raw binary")
