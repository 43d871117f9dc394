"""Near-duplicate texts by SimHash fingerprints and fuzzy Golay-code keys.

A fingerprint of 64 bits is cut into three segments.  If two fingerprints differ in
at most four bits, some pair of segments differs in at most two bits altogether.  A
segment's keys are the indices of all Golay codewords within four bits of it (one or
six): two segments at most two bits apart have a midpoint whose own codeword, at most
three bits off, is a key of both.  Keys of two segments together select candidates,
which are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.key_maps import split_by_hash
from shoplens.llm.storage import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b110001110101  # of the binary Golay code of length 23
CHUNK_ROWS = 1_000_000


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text over shingles of ``size`` words, as a signed 64-bit number."""
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: max(1, len(words) - size + 1)], ends[min(size, len(words)) - 1 :]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts))
    # one byte counts one bit: eight at a time are added as a 64-bit number, over at most 255 rows
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, name: str = "fp") -> DataFrame:
    """``docs`` with each text's fingerprint added as ``name``; null and empty texts have zero."""
    schema = docs.select("*", F.lit(0).cast("long").alias(name)).schema
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", size) for t in batch.column(column).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def _remainders(words: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


def _corrections() -> np.ndarray:
    """For each remainder, the changes of at most four bits that lead to a codeword.

    Rows shorter than six repeat their first entry.
    """
    table: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        changes = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for change, rest in zip(changes.tolist(), _remainders(changes).tolist()):
            table[rest].append(change)
    return np.array([row + row[:1] * (6 - len(row)) for row in table])


def segment_keys(segments: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    """Codeword indices near each segment, six columns; repeats stand for missing ones."""
    return (segments[:, None] ^ corrections[_remainders(segments)]) >> 11


def _candidate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corrections = _corrections()
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(fps), 4096):
            part = fps[at : at + 4096]
            keys = [segment_keys(part >> first & ((1 << width) - 1), corrections) for first, width in SEGMENTS]
            single = [np.concatenate([np.ones((len(k), 1), bool), k[:, 1:] != k[:, :1]], axis=1) for k in keys]
            for n, (i, j) in enumerate(combinations(range(3), 2)):
                both = (n << 24) + (keys[i][:, :, None] << 12) + keys[j][:, None, :]
                real = single[i][:, :, None] & single[j][:, None, :]
                owner = np.broadcast_to(part[:, None, None], both.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[real].astype(np.int32)), pa.array(owner[real])], ["key", "fp"]
                )


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the smallest value it is connected to, itself left out."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def _links_of(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key, reduced to one link per connected value."""
    a, b, waiting = fps[:0], fps[:0], []
    at, step, held = np.arange(len(keys)), 0, 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at + step] == keys[at]]
        near = at[np.bitwise_count((fps[at + step] ^ fps[at]).view(np.uint64)) <= max_bits]
        waiting.append((fps[near], fps[near + step]))
        held += len(near)
        if held > CHUNK_ROWS or not len(at):
            a, b = _spanning(np.concatenate([a, *(x for x, _ in waiting)]), np.concatenate([b, *(y for _, y in waiting)]))
            waiting, held = [], 0
    return a, b


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` (up to 4) apart.

    Not every pair is listed: within a task, each connected fingerprint links to
    the smallest one it reaches, which keeps every connection.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in _links_of(keys, fps, max_bits)], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                keys, fps = (np.concatenate(x) for x in zip(*held))
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                yield out(keys[:whole], fps[:whole])
                held, rows = [(keys[whole:], fps[whole:])], 0
        if held:
            yield out(*(np.concatenate(x) for x in zip(*held)))

    keys = distinct.select("fp").mapInArrow(_candidate_keys, "key int, fp long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``max_bits`` apart.  Texts without words share fingerprint zero and are
    linked like any others; rows that repeat an id are answered row by row.
    """
    rows = with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), size)
    return _grouped(saved(rows.select("doc_id", "fp"), "fingerprints"), max_bits)


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    groups = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "groups")
    roots = connected_components(fingerprint_links(groups, max_bits)).withColumnRenamed("node", "fp")
    groups = groups.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = saved(groups, "rooted")
    first = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.join(first, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates.

    Rows without an id stay.  Rows that share an id but not the text are judged
    one by one.  Only rows whose id may belong to a removed one are joined; they
    get their fingerprint again, which saves writing every text beside it.
    """
    fp = "_fp"
    while fp in map(str.lower, docs.columns):
        fp += "_"
    found = near_duplicates(docs, size, max_bits).where("doc_id <> component_id")
    gone = saved(found.select("doc_id", F.col("fp").alias(fp)).distinct(), "gone")
    row_id = F.xxhash64(F.col("doc_id").cast("long"))
    doubtful, others = split_by_hash(docs, row_id, gone.select(F.xxhash64("doc_id")))
    stay = with_fingerprints(doubtful, size, fp).join(gone, ["doc_id", fp], "left_anti")
    return others.union(stay.select(*docs.columns))
