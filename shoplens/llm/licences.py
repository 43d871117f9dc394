"""Licence notices in texts as an exact set-similarity join with short templates.

Template words are ordered by how many documents hold them, rarest first.  A text
that holds the wanted share of a template must hold one of its first few words, so
only texts with such a word are looked at.  Texts too short to qualify, and texts
whose first common word stands too late in the template, are passed over; the rest
are counted exactly.  Notices are then looked for in overlapping blocks: a line and as
many words after it as a notice that begins there can take, however it is wrapped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# label and words of phrases whose places are counted in the whole text
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# label and words of notices, and the words in a row that tell them from similar ones
NOTICES = [
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution license", "attribution"),
    ("cc-by-nc", "licensed under cc by nc", "nc"),
    ("gpl", "this work is licensed under the gnu general public license", "gnu general"),
    ("lgpl", "gnu lesser general public license", "lesser"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("mit", "released under the mit license", "the mit license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla"),
]
CONTAINMENT = 0.8
# letters and digits stay, A-Z becomes a-z, bytes of other alphabets stay, the rest parts words
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the templates' vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(split_words(text.as_py() or b"")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"]
        )

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word binary, n long")
    return {bytes(r[0]): r[1] for r in counts.groupBy("word").agg(F.sum("n")).collect()}


class TemplateIndex:
    """Templates by the rare words of which a qualifying block must hold one."""

    def __init__(self, templates: list[tuple[str, str]], share: float, frequency: dict[bytes, int]):
        self.heads: dict[bytes, list[tuple[int, int]]] = {}
        self.templates = []
        for n, (label, text) in enumerate(templates):
            words = sorted(set(split_words(text.encode())), key=lambda w: (frequency.get(w, 0), w))
            need = max(1, ceil(share * len(words) - 1e-9))
            self.templates.append((label, text.encode().split(), words, need))
            for at, word in enumerate(words[: len(words) - need + 1]):
                self.heads.setdefault(word, []).append((n, at))

    def matches(self, block: set[bytes]) -> Iterator[int]:
        """Templates of which ``block`` holds the wanted share."""
        first: dict[int, int] = {}
        for word in self.heads.keys() & block:
            for n, at in self.heads[word]:
                first[n] = min(at, first.get(n, at))
        for n, at in sorted(first.items()):
            _, _, words, need = self.templates[n]
            if len(block) >= need and len(words) - at >= need:
                common = sum(w in block for w in words[at:])
                if common >= need:
                    yield n


def _line_bounds(text: bytes) -> list[tuple[int, int]]:
    """First word of each line with words, and the first one after it."""
    ends = list(accumulate(len(split_words(line)) for line in text.split(b"\n")))
    return [(a, b) for a, b in zip([0, *ends], ends) if a < b]


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    found, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                found.append(at)
    except ValueError:
        return found


def scan_licences(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str, str]] = NOTICES,
    share: float = CONTAINMENT,
) -> DataFrame:
    """Licence phrases and notices of every row of ``docs`` (doc_id, text).

    ``n_base``, ``first_word`` and ``last_word`` describe all places of the
    phrases, counted in words from 0; ``labels`` adds those of notices of which a
    block holds at least ``share`` and the distinguishing words.  ``score`` is the largest share found, 1 where
    a phrase stands.  Null and empty texts have no words, no places and score 0.
    """
    marks = [split_words(mark.encode()) for _, _, mark in notices]
    notices = [(label, text) for label, text, _ in notices]
    vocabulary = {w for _, text in phrases + notices for w in split_words(text.encode())}
    frequency = word_frequencies(docs, vocabulary)

    def scan(text: bytes, whole: TemplateIndex, blocks: TemplateIndex) -> tuple:
        words = split_words(text)
        distinct = set(words)
        places, base, labels, score = [], set(), set(), 0.0
        for n in whole.matches(distinct):
            if at := _places(words, whole.templates[n][1]):
                places += at
                base.add(whole.templates[n][0])
                score = 1.0
        lines = None
        for n in blocks.matches(distinct):
            if marks[n] and not _places(words, marks[n]):
                continue
            label, notice, template, need = blocks.templates[n]
            lines = lines or _line_bounds(text)
            for begin, end in lines:
                block = words[begin : end + len(notice) - 1]
                common = len(set(template).intersection(block))
                if common >= need and (not marks[n] or _places(block, marks[n])):
                    labels.add(label)
                    score = max(score, common / len(template))
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), score,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, blocks = TemplateIndex(phrases, 1.0, frequency), TemplateIndex(notices, share, frequency)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            if batch.num_rows:
                columns = zip(*[scan(t.as_py() or b"", whole, blocks) for t in batch.column(1)])
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                names = [part.split()[0] for part in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)
