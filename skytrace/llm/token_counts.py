"""Token counts under a word-level BPE vocabulary, by merging arrays rank by rank.

Pre-tokens that a task has not met before are merged together: their symbols
lie one after the other in one array.  In each round every pre-token applies
its own lowest-ranked pair, wherever that occurs in it, and all pre-tokens do
so at once.  A pre-token without a pair left is done; its surviving symbols
are its tokens.  Very long pre-tokens need too many rounds for that: for them
only the places next to the last merges are looked at again.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skytrace.llm.text import slices, utf8

REMEMBERED = 500_000         # pre-tokens whose counts a task keeps
LONG_BYTES = 1000            # from this length on a pre-token is merged by itself
NO_PAIR = np.iinfo(np.int64).max

# Capitals that Unicode 16 gave a small letter: U+A7CB (to U+0264) and U+A7DC (to U+019B).  The last entry lower-cases
# a capital sigma by itself, so that it never takes its final form.
LOWER = str.maketrans({"\ua7cb": "\u0264", "\ua7dc": "\u019b", "Σ": "σ"})


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(others)) for b in range(256)]


class WordVocabulary:
    """A tokenizer file's merges, word pattern and special tokens, ready for counting."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, ids = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[s] for s in byte_symbols()])
        self.last = np.array([ids[s + end] for s in byte_symbols()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        # white space as Unicode defines it, without the separators 1C to 1F
        words = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(words["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")

    def pretokens(self, text: str) -> tuple[list[str], int]:
        """The words of a text, normalised, and its number of special tokens."""
        parts = self.special.split(text)
        found = []
        for part in parts:
            plain = unicodedata.normalize("NFC", part).translate(LOWER).lower()
            found += self.pattern.findall(plain)
        return found, len(parts) - 1

    def count(self, pretokens: list[str]) -> np.ndarray:
        """Number of tokens of each (non-empty) pre-token."""
        raw = [p.encode() for p in pretokens]
        counts = np.zeros(len(raw), dtype=np.int64)
        short = [i for i, r in enumerate(raw) if len(r) < LONG_BYTES]
        for i in {*range(len(raw))}.difference(short):
            counts[i] = self._count_long(raw[i])
        if short:
            counts[short] = self._count_together([raw[i] for i in short])
        return counts

    def _count_long(self, raw: bytes) -> int:
        """Tokens of one pre-token: its pairs wait in order of rank and place, and a merge adds the pairs beside it."""
        data = np.frombuffer(raw, dtype=np.uint8)
        ids = np.r_[self.inner[data[:-1]], self.last[data[-1]]]
        ranks = self._ranks(ids, np.zeros(len(ids), dtype=np.int64))
        at = np.flatnonzero(ranks != NO_PAIR)
        waiting = np.sort(ranks[at] << 32 | at).tolist()
        symbols, count, end = ids.tolist(), len(ids), len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        while waiting:
            rank, left = divmod(heapq.heappop(waiting), 1 << 32)
            right = after[left]
            if right == end or self.rank_of.get(symbols[left] << 32 | symbols[right]) != rank:
                continue                         # one of the two has been merged since
            symbols[left], symbols[right] = int(self.merged[rank]), -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
            count -= 1
            for first in (before[left], left):
                if first >= 0 and after[first] < end:
                    beside = self.rank_of.get(symbols[first] << 32 | symbols[after[first]])
                    if beside is not None:
                        heapq.heappush(waiting, beside << 32 | first)
        return count

    def _count_together(self, raw: list[bytes]) -> np.ndarray:
        """Tokens of each of many pre-tokens, merged in common rounds."""
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(raw)), sizes)
        counts = np.ones(len(raw), dtype=np.int64)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            length = np.diff(np.r_[first, len(owner)])
            ranks = self._ranks(symbols, owner)
            lowest = np.minimum.reduceat(ranks, first)
            counts[owner[first]] = length
            hit = (ranks == np.repeat(lowest, length)) & (ranks != NO_PAIR)
            hit = _alternate(hit)
            symbols[hit] = self.merged[ranks[hit]]
            stays = np.repeat(lowest != NO_PAIR, length)
            stays[1:] &= ~hit[:-1]
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol, or ``NO_PAIR``."""
        found = np.full(len(symbols), NO_PAIR)
        pair = symbols[:-1] << 32 | symbols[1:]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = np.flatnonzero((self.pairs[place] == pair) & (owner[:-1] == owner[1:]))
        found[known] = self.ranks[place[known]]
        return found


def _alternate(hit: np.ndarray) -> np.ndarray:
    """Of neighbouring hits (as in a row of one letter) keep the first, third and so on."""
    at = np.flatnonzero(hit)
    if len(at) and (np.diff(at) == 1).any():
        run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], np.arange(len(at)), 0))
        hit = np.zeros_like(hit)
        hit[at[(np.arange(len(at)) - run) % 2 == 0]] = True
    return hit


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> WordVocabulary:
    """One vocabulary for all tasks that a Python worker runs in turn."""
    return WordVocabulary(definition)


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``definition`` is the JSON text of a tokenizer file.  Special tokens that
    stand in a text count as one token each; none are added.  Null and empty
    texts have no tokens.  Repeated ids are counted each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _vocabulary(shared.value), {}
        for batch in batches:
            for part in slices(batch):
                texts = utf8(part.column(1))
                found = [vocabulary.pretokens((t or b"").decode()) for t in texts]
                if len(known) > REMEMBERED:
                    known = {}
                new = list({p for pretokens, _ in found for p in pretokens if p not in known})
                known.update(zip(new, vocabulary.count(new).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t or b"") for t in texts], pa.int64()),
                     pa.array([sum(map(known.__getitem__, p)) + extra for p, extra in found], pa.int64())],
                    names=[id_col, "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
