import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import packing

CAPACITY = 50


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


def library_ids(tokenizer, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_pieces_hold_the_ids_of_the_library(spark, odd_docs, odd_rows, tokenizer):
    rows = packing.token_pieces(odd_docs, tokenizer, CAPACITY).collect()
    got = sorted((r.doc_id or -1, r.piece, r.start, r.length, bytes(r.ids)) for r in rows)
    expected = []
    for doc_id, text, _ in odd_rows:
        ids = library_ids(tokenizer, text)
        for n, at in enumerate(range(0, len(ids), CAPACITY)):
            part = np.array(ids[at : at + CAPACITY], "<u4")
            expected.append((doc_id or -1, n, at, len(part), part.tobytes()))
    assert got == sorted(expected)


# made up for the test: marks, white space and special tokens where they are easily misread
HARD_TEXTS = [
    "a.\nb!", "", " ", "x<|endoftext|> yz<|endoftext|>.", "<|endoftext |>", "tab\there and there.", " lead  two ",
    "it's dogs' U.S.'s 12,000.5%", "“Quoted.” said", "İstanbul ΣΑΣ éa.", "\n", "日本語。テキスト 漢字.", "\x1c\x1dx\x85y", "...", "5.",
]


def test_words_apart_give_the_ids_of_the_whole_text(tokenizer):
    import pyarrow as pa

    encoder = packing.WordEncoder(tokenizer)
    for texts in (HARD_TEXTS, HARD_TEXTS[::-1]):
        ids, ends = encoder.encode(pa.array([*texts, None]), packing.END_ID)
        parts = np.split(np.frombuffer(ids, "<u4"), ends[:-1])
        assert [p.tolist() for p in parts] == [library_ids(tokenizer, t) for t in [*texts, ""]]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60)))
def test_plan_gives_every_piece_its_own_room(counts):
    slots = sorted(packing.plan_sequences(counts, 40))
    used: dict[int, list[tuple[int, int]]] = {}
    for n, (length, rank, each, first, offset) in enumerate(slots):
        until = slots[n + 1][1] if n + 1 < len(slots) and slots[n + 1][0] == length else counts[length]
        for r in range(rank, until):
            turn, place = divmod(r - rank, each)
            used.setdefault(first + turn, []).append((offset + place * length, length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for sequence in used.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 40
    room: list[int] = []  # the same choice made piece by piece
    for length in sorted((k for k, v in counts.items() for _ in range(v)), reverse=True):
        fitting = [left for left in room if left >= length]
        if fitting:
            room.remove(min(fitting))
        room.append(min(fitting, default=40) - length)
    assert len(used) == len(room)


def test_whole_table_is_packed_without_gaps(odd_docs, tokenizer):
    docs = odd_docs.withColumnRenamed("key", "sequence_id")
    pieces = packing.token_pieces(docs, tokenizer, CAPACITY).withColumnRenamed("piece", "row")
    rows = packing.pack_pieces(pieces, CAPACITY).collect()
    assert len(rows) == pieces.count()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= CAPACITY
    assert len(ends) <= -(-sum(ends.values()) // CAPACITY) + 1
    assert sorted(zlib.crc32(r.ids) for r in rows) == sorted(zlib.crc32(r.ids) for r in pieces.collect())


def test_tables_without_rows_and_pieces_too_long(spark, odd_docs, tokenizer):
    assert packing.pack_pieces(packing.token_pieces(odd_docs.where("false"), tokenizer)).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_pieces(spark.range(1).selectExpr("5000L AS length"))


def test_one_common_length_is_spread(spark):
    """A length that a third of all rows share takes consecutive slots from all parts of the table."""
    lengths = random.Random(2).choices([7, 3, 4, 11, 50], [5, 3, 3, 3, 1], k=3000)
    rows = spark.createDataFrame([(n,) for n in lengths], "length long").repartition(7)
    packed = packing.pack_pieces(rows, CAPACITY).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == 3000
    assert len({r.sequence_id for r in packed}) <= 1.05 * sum(lengths) / CAPACITY
