"""Removal of passages that an earlier document already holds.

A window of consecutive words is repeated if the same words start in a document with
a smaller id.  Each window is filed under its anchor, the smallest hash among the short
word runs inside it, so equal windows always meet in the same shard.  Anchors of a single
document are settled at once.  Under an anchor that very many documents share, each window
is filed by the hash of all its words instead, which spreads a common phrase with
different words around it over all shards.  A shard streams its passages in order of
document id through suffix automata of the passages seen so far: the matching statistics
tell where a window is known already.  Only maps of shared and crowded anchors, whose size
is fixed, are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
PASSAGE_WINDOWS = 32
MAP_BITS = 28
CROWD = 5000
MULTIPLIER = 0x9E3779B97F4A7C15


class SuffixAutomaton:
    """All runs of words of the passages added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state after ``word`` that stands for runs ending as ``state`` does, split off if need be."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._target(state, word)
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def window_anchors(words: list[bytes], window: int, run: int) -> np.ndarray:
    """The anchor of each window; empty if there are fewer words than a window has."""
    if len(words) < window:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - run + 1
    runs = np.zeros(count, np.uint64)
    for i in range(run):
        runs = (runs ^ hashes[i : i + count]) * np.uint64(MULTIPLIER)
        runs ^= runs >> np.uint64(29)
    low, width, span = runs, 1, window - run + 1
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    if rest := span - width:
        low = np.minimum(low[:-rest], low[rest:])
    return low.view(np.int64)


def _marked(anchors: np.ndarray, bit_map: np.ndarray) -> np.ndarray:
    bits = anchors.view(np.uint64) >> np.uint64(64 - MAP_BITS)
    word = bit_map[(bits >> np.uint64(6)).astype(np.int64)].view(np.uint64)
    return (word >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def _shared_anchors(docs: DataFrame, window: int, run: int, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit maps that mark at least every anchor of more than one document, and of more than ``crowd``.

    Their size is fixed, so they can be sent to every task however many documents
    there are; the more anchors share a bit, the less they sort out.  A document
    with many windows under one anchor counts as several.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = batch.column(0)[at : at + 500]
                found = [np.unique(window_anchors(t.as_py().split(), window, run), return_counts=True) for t in texts]
                times = np.maximum(1, np.concatenate([n for _, n in found]) // PASSAGE_WINDOWS)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.concatenate([a for a, _ in found]), times))], ["anchor"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty(0, np.int64)
        for batch in batches:
            sorted_anchors = np.concatenate([last, batch.column(0).to_numpy()])
            last = sorted_anchors[-crowd:]
            again = np.unique(sorted_anchors[1:][sorted_anchors[1:] == sorted_anchors[:-1]])
            crowded = np.unique(sorted_anchors[crowd:][sorted_anchors[crowd:] == sorted_anchors[:-crowd]])
            yield pa.RecordBatch.from_arrays([pa.array(again), pa.array(np.isin(again, crowded))], ["anchor", "crowded"])

    # almost all anchors differ, so sorting them beats counting them in hash tables
    rows = docs.select(F.col("text").cast("binary")).mapInArrow(anchors, "anchor long")
    shared = rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        repeated, "anchor long, crowded boolean"
    )
    bit = F.shiftrightunsigned("anchor", 64 - MAP_BITS)
    mark = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - MAP_BITS}) & 63 as int))")
    marks = shared.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(mark).alias("shared"), F.bit_or(F.when(F.col("crowded"), mark).otherwise(F.lit(0).cast("long"))).alias("crowded")
    )
    marks = marks.toArrow()
    maps = np.zeros((2, 2 ** (MAP_BITS - 6)), np.int64)
    for bit_map, name in zip(maps, ["shared", "crowded"]):
        bit_map[marks["at"].to_numpy()] = marks[name].to_numpy()
    return maps[0], maps[1]


def _passages(docs: DataFrame, window: int, run: int, crowd: int = CROWD) -> DataFrame:
    """Runs of windows under one anchor that other documents may have, with their words.

    ``key`` is the anchor, or the hash of a single window whose anchor is crowded.
    """
    maps = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs, window, run, crowd))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                out: list[tuple] = []
                for doc, row, text in zip(*(c[at : at + 200] for c in batch.columns)):
                    words = text.as_py().split()
                    anchors = window_anchors(words, window, run)
                    if not len(anchors):
                        continue
                    begin = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
                    end = np.append(begin[1:], len(anchors))
                    shared, crowded = maps.value
                    hit = np.flatnonzero(_marked(anchors[begin], shared))
                    spread = _marked(anchors[begin[hit]], crowded)
                    doc_id, row_id = doc.as_py(), row.as_py()
                    for lo, hi in zip(begin[hit[spread]].tolist(), end[hit[spread]].tolist()):
                        for a in range(lo, hi):
                            text = b" ".join(words[a : a + window])
                            key = xxhash.xxh64_intdigest(text) - 2**63
                            out.append((key, doc_id, row_id, a, text))
                    hit = hit[~spread]
                    for anchor, lo, hi in zip(anchors[begin[hit]].tolist(), begin[hit].tolist(), end[hit].tolist()):
                        for a in range(lo, hi, PASSAGE_WINDOWS):
                            b = min(hi, a + PASSAGE_WINDOWS) + window - 1
                            out.append((anchor, doc_id, row_id, a, b" ".join(words[a:b])))
                if out:
                    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                    names = ["key", "doc_id", "row", "start", "words"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    rows = docs.select("doc_id", "row", F.col("text").cast("binary"))
    return rows.mapInArrow(cut, "key long, doc_id long, row long, start int, words binary")


def _known_windows(passages: DataFrame, window: int) -> DataFrame:
    """(row, start, n): runs of n windows of a row that start in an earlier document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, int]] = []
        for _, filed in groupby(rows(batches), key=lambda r: r[0]):
            automaton, whole, waiting = SuffixAutomaton(), set(), []
            for _, own in groupby(filed, key=lambda r: r[1]):
                new = set()
                for _, _, row, start, text in own:
                    if text in whole:
                        out.append((row, start, text.count(b" ") + 2 - window))
                        continue
                    new.add(text)
                    if whole:
                        for earlier in waiting:
                            automaton.add(earlier.split(b" "))
                        waiting = []
                        known = enumerate(automaton.matches(text.split(b" ")), 1 - window)
                        out += [(row, start + i, 1) for i, length in known if length >= window]
                waiting += new
                whole |= new
            if len(out) > 50_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(out: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = zip(*out) if out else ([], [], [])
        types = [pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["row", "start", "n"])

    ordered = passages.repartition("key").sortWithinPartitions("key", "doc_id")
    return ordered.mapInArrow(match, "row long, start int, n int")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row of ``docs``.

    Words covered by a window that also starts in a document with a smaller id
    are removed; all windows are judged on the given texts.  The kept words are
    joined by single spaces.  Null and empty texts have no words.  Rows without
    an id are neither judged nor compared with; rows that repeat an id are
    judged one by one and don't count as earlier documents to each other.
    Anchors of more than ``crowd`` documents are spread over several tasks.
    """
    run = min(ANCHOR_WORDS, window)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    passages = _passages(texts.where("doc_id is not null"), window, run, crowd)
    known = _known_windows(passages, window).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts, starts, counts = (c[at : at + 500] for c in batch.columns)
                out = [cleaned(t.as_py().split(), s, n) for t, s, n in zip(texts, starts, counts)]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), pa.string()])]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_words", "n_removed", "kept_text"])

    def cleaned(words: list[bytes], starts: pa.Scalar, counts: pa.Scalar) -> tuple[int, int, bytes]:
        if not starts.is_valid:
            return len(words), 0, b" ".join(words)
        begin, n = starts.values.to_numpy(), counts.values.to_numpy()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + n + window - 1, -1)
        kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()])

    joined = texts.join(known.hint("shuffle_hash"), "row", "left")
    return joined.select("doc_id", F.col("text").cast("binary"), "starts", "counts").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )
