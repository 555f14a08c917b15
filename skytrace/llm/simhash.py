"""SimHash near-duplicates, found around the anchors of a covering code.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles; texts whose fingerprints differ in at most three bits are linked.

Fingerprints that differ in three bits differ in at most one bit of one
half.  Each half is read as a 31-bit word of the space covered by the perfect
Hamming code: every word lies within one bit of exactly one codeword.  The
codewords are the anchors.  If two halves differ in one bit, the anchor
nearest to the first lies within two bits (covering radius plus threshold) of
the second.  So a fingerprint is copied to all anchors within two bits, 1 or
16 of the 2^26 per half, and compared only with those at the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.text import slices, utf8
from skytrace.operators.components import component_roots
from skytrace.session import stage_table

MAX_DISTANCE = 3
HASH_SEED = 42
HALF_BITS = 31                       # length of the Hamming code
HALF_SHIFTS = (0, 32)                # where each half starts in the fingerprint
BLOCK_SHINGLES = 1 << 16             # shingles whose bits are counted at once


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority of the XXH64 bits over all word shingles; zero if there is no word.

    A-Z are lower-cased; words are runs without ASCII white space.  A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK_SHINGLES):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(n, start + BLOCK_SHINGLES))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``fingerprint``, a 64-bit pattern held as a long.

    Null and blank texts have fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = np.array([fingerprint(t, shingle_words) for t in utf8(part.column(1))],
                                 dtype="<u8")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found.view("<i8"))], names=[id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, fingerprint long")


def anchors(halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """All codewords within two bits of each 31-bit word.

    Yields (row numbers, codewords, whether these are the rows' nearest ones).
    The syndrome of a word is the position of the bit that separates it from
    its nearest codeword, or zero; flipping any two positions whose exclusive
    or is the syndrome gives the codewords two bits away.
    """
    syndrome = np.zeros(len(halves), dtype=np.int64)
    for position in range(1, HALF_BITS + 1):
        syndrome ^= np.where(halves >> (position - 1) & 1, position, 0)

    def flip(position: np.ndarray) -> np.ndarray:
        return np.where(position > 0, 1 << np.maximum(position - 1, 0), 0)

    yield np.arange(len(halves)), halves ^ flip(syndrome), True
    for position in range(1, HALF_BITS + 1):
        other = syndrome ^ position
        rows = np.flatnonzero((syndrome > 0) & (other > position))
        yield rows, halves[rows] ^ flip(np.int64(position)) ^ flip(other[rows]), False


def _at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1 << 14):
            node, prints = part.column("node"), part.column("fingerprint")
            values = prints.to_numpy(zero_copy_only=False)
            for half, shift in enumerate(HALF_SHIFTS):
                words = values >> shift & ((1 << HALF_BITS) - 1)
                for rows, codewords, nearest in anchors(words):
                    picked = pa.array(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codewords << 1 | half), prints.take(picked), node.take(picked),
                         pa.array(np.full(len(rows), nearest))],
                        names=["anchor", "fingerprint", "node", "nearest"])


def spanning_links(anchor: np.ndarray, prints: np.ndarray, nearest: np.ndarray,
                   max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that join all close fingerprints at the same anchor, without listing every pair.

    Rows are sorted by anchor.  Each is compared with the next, the one after
    it and so on while any anchor has rows that far apart; a close pair is
    returned only if earlier pairs do not join its two rows already.
    """
    n = len(anchor)
    label = np.arange(n)
    last = np.searchsorted(anchor, anchor, side="right")      # end of each row's anchor
    left, right = [], []
    rows, step = np.arange(n), 1
    while len(rows := rows[rows + step < last[rows]]):
        other = rows + step
        close = ((nearest[rows] | nearest[other]) & (label[rows] != label[other])
                 & (np.bitwise_count(prints[rows] ^ prints[other]) <= max_distance))
        for a, b in zip(rows[close].tolist(), other[close].tolist()):
            while label[a] != a:
                a = label[a]
            while label[b] != b:
                b = label[b]
            if a != b:
                label[max(a, b)] = min(a, b)
                left.append(a)
                right.append(b)
        if close.any():
            while (label != label[label]).any():
                label = label[label]
        step += 1
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def _links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # rows of the batch's last anchor wait for the next batch
            anchor = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchor[0]):
                yield from close([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        yield from close(held)

    def close(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        column = lambda name: table.column(name).to_numpy()
        a, b = spanning_links(column("anchor"), column("fingerprint").view(np.uint64),
                              column("nearest"), max_distance)
        node = table.column("node").combine_chunks()
        yield pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b))],
                                         names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the least id reachable.  Other columns
    of ``docs`` are ignored, whatever their names.

    Null, empty and blank texts share fingerprint zero and are linked like
    any other.  Repeated ids give repeated rows.  A row without an id gets the
    component of rows with the same fingerprint, or null.  An empty table
    gives an empty result.

    Equal fingerprints are reduced to one row before anything is compared, so
    exact copies cost nothing however many there are.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    prints = stage_table(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stage_table(
        prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")).filter("node is not null"),
        "fingerprint-nodes")
    id_type = docs.schema[id_col].dataType.simpleString()
    copies = nodes.mapInArrow(
        _at_anchors, f"anchor long, fingerprint long, node {id_type}, nearest boolean")
    links = (copies.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_links(max_distance), f"a {id_type}, b {id_type}"))
    roots = component_roots(links)
    labels = (nodes.join(roots, nodes.node == roots.id, "left")
              .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return (prints.join(labels, "fingerprint", "left")
            .select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int = MAX_DISTANCE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: that with the least id.

    All columns stay.  Of rows that repeat the kept id, one stays.  Rows
    without an id cannot be told apart and are kept as they are.
    """
    groups = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    # most documents are the only one of their group and id: only the others are looked up
    marked = stage_table(groups.groupBy(F.col(id_col).alias("_marked"))
                         .agg((F.max("component_id") == F.col("_marked")).alias("_stays"), F.count(F.lit(1)).alias("_rows"))
                         .filter("not _stays or _rows > 1"), "marked-ids")
    rows = docs.join(marked, docs[id_col] == marked["_marked"], "left")
    once = rows.filter(marked["_marked"].isNull()).select(docs["*"])
    repeated = rows.filter(marked["_stays"]).select(docs["*"]).dropDuplicates([id_col])
    return once.union(repeated)
