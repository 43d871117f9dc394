"""Documents cut into token pieces and packed into as few training sequences as possible.

The plan is made from counts: of every length from the longest down, all pieces are placed
best-fit at once, into the fullest sequences that still have room.  Only one count per length
reaches the driver, and the plan has a few rows per length at any number of documents.  Every
piece then takes the planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
BATCH_DOCS = 2500
KNOWN_WORDS = 800_000
KNOWN_CHARACTERS = 20_000_000
WORDS_AT_ONCE = 50_000
# a letter or digit, the marks after it, and the end of the word
BEFORE_MARKS = r"([\pL\pN])([!-/:-@\[-`{-~]+)(?:[ \n]|$)|\n"
RANK_BITS = 44


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and part letters from the marks after them.

    With those, a text's ids are the ids of its words in a row, and a word is encoded
    once however often it occurs.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[pa.Buffer, np.ndarray]:
        """All texts' ids as little-endian 32-bit numbers, ``end_id`` after each text, and where each text ends."""
        texts, end = pc.fill_null(texts.cast(pa.large_string()), ""), _codes([end_id])
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        words = pc.replace_substring_regex(pc.if_else(pa.array(whole), "", texts), BEFORE_MARKS, r"\1 \2 ")
        words = pc.split_pattern(words, " ")
        coded = words.flatten().dictionary_encode()
        codes = [*self._codes_of(coded.dictionary.to_pylist()), end]
        closing = np.full(len(texts), len(codes) - 1)
        for n in np.flatnonzero(whole):  # special tokens are found in whole texts only
            closing[n] = len(codes)
            codes.append(_codes(self.tokenizer.encode(texts[n].as_py(), add_special_tokens=False).ids) + end)
        word_ends = words.offsets.to_numpy()[1:]
        order = np.insert(coded.indices.to_numpy(), word_ends, closing)
        found = pa.array(codes, pa.large_binary()).take(pa.array(order))
        ends = np.frombuffer(found.buffers()[1], "<i8")[1 : len(found) + 1] // 4
        return found.buffers()[2], ends[word_ends + np.arange(len(word_ends))]

    def _codes_of(self, words: list[str]) -> list[bytes]:
        new = list(set(words) - self.known.keys())
        if len(self.known) + len(new) > KNOWN_WORDS or self.characters > KNOWN_CHARACTERS:
            self.known, self.characters, new = {}, 0, words
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at : at + WORDS_AT_ONCE]
            text = " ".join(part)
            self.characters += len(text)
            if len(text.split()) != len(part):  # empty words or other white space among them
                for word in [w for w in part if len(w.split()) != 1]:
                    self.known[word] = _codes(self.tokenizer.encode(word, add_special_tokens=False).ids)
                part = [w for w in part if len(w.split()) == 1]
                text = " ".join(part)
            self._learn(part, text)
        return list(map(self.known.__getitem__, words))

    def _learn(self, words: list[str], text: str) -> None:
        """Run the tokenizer's own steps over all ``words`` in one text; a gap in the places begins the next word."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        tokenize, known = self.tokenizer.model.tokenize, self.known
        following, end, word = iter(words), -1, ""
        for token, (start, stop) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            code = _codes([t.id for t in tokenize(token)])
            if start > end:
                word = next(following)
                known[word] = code
            else:
                known[word] += code
            end = stop


def _codes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(spec)


def _spread(counts: np.ndarray) -> np.ndarray:
    """The numbers 0, 1, ... below each count, in a row."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, text_col: str = "text"
) -> DataFrame:
    """The documents' token ids in pieces of at most ``capacity``: (doc_id, piece, start, length, ids).

    Every document ends with ``end_id``; a null or empty text is that id alone.  Only longer
    documents are cut: ``piece`` counts from 0 and ``start`` is the number of the document's ids
    before the piece.  ``ids`` holds little-endian unsigned 32-bit numbers.  Repeated rows and
    ids are documents of their own.
    """
    rows = docs.select("doc_id", F.col(text_col).alias("text"))
    schema = rows.select(
        "doc_id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").alias("ids"),
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                ids, ends = encoder.encode(part.column(1), end_id)
                lengths = np.diff(ends, prepend=0)
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(ends)), pieces)
                piece = _spread(pieces)
                start = piece * capacity
                length = np.minimum(lengths[doc] - start, capacity)
                places = np.concatenate([[0], np.cumsum(length)]) * 4
                held = pa.Array.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(places.astype("<i8")), ids]
                )
                columns = [part.column(0).take(pa.array(doc)), piece.astype(np.int32), start, length, held.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema.names)

    return rows.mapInArrow(run, schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts`` pieces of each length: (length, first rank, pieces a sequence, first sequence, offset).

    A slot row covers the ranks up to the next row of its length, some pieces to each of a run of
    sequences with equal room.  Filling a run at least halves its room, so rows stay few.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    open_rooms: list[int] = []
    slots, sequences = [], 0

    def leave(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in room:
                room[left] = []
                insort(open_rooms, left)
            room[left].append((first, count))

    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit sequences of {capacity}")
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(open_rooms, length)
            if at < len(open_rooms):
                left = open_rooms[at]
                first, count = room[left].pop()
                if not room[left]:
                    del room[left], open_rooms[at]
            else:
                left, first, count = capacity, sequences, -(-(total - rank) // (capacity // length))
                sequences += count
            each = min(left // length, total - rank)
            used = min(count, (total - rank) // each)
            slots.append((length, rank, each, first, capacity - left))
            rank += used * each
            leave(left - each * length, first, used)
            leave(left, first + used, count - used)
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity`` tokens.

    ``length`` is a row's number of tokens, from 1 to ``capacity``.  Sequences are filled from 0
    without gaps.  Which of several pieces of one length takes which slot is left open.  Columns
    with the new names are replaced; an empty table gives an empty one.
    """
    row, number = F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
    rows = saved(pieces.drop("sequence_id", "offset").select(row, F.col("length").cast("long").alias("size"), number), "pieces")
    # ranks within a length are counted per written part, so a common length is never one group
    rows = rows.withColumn("part", F.shiftright("number", 33))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("size", "part").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = parts.select("size", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    counts = {r["size"]: r["pieces"] for r in parts.groupBy("size").agg(F.sum("pieces").alias("pieces")).collect()}
    inside = F.row_number().over(Window.partitionBy("size", "part").orderBy("number")) - 1
    ranked = rows.select("row", "size", "part", inside.alias("inside")).join(earlier, ["size", "part"])
    ranked = ranked.select("row", "size", (F.col("inside") + F.col("earlier")).alias("rank"))

    slots = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    keys = (slots[:, 0] << RANK_BITS) + slots[:, 1]
    schema = ranked.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("size", "rank"))
            _, first_rank, each, first, offset = slots[np.searchsorted(keys, (size << RANK_BITS) + rank, "right") - 1].T
            turn, place = np.divmod(rank - first_rank, each)
            columns = [batch.column("row"), pa.array(first + turn), pa.array(offset + place * size)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return ranked.mapInArrow(run, schema).select("row.*", "sequence_id", "offset")
