"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text is cut into words that begin with their spaces.  The distinct words of a batch
are sorted, which lays them out like a trie walked depth-first: neighbours share a
prefix, and for each place in that prefix the best score and the start of the last piece
are kept instead of computed again.  Decoding joins the pieces' bytes and gives back the exact text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
BATCH_DOCS = 1000
UNKNOWN_PENALTY = 10.0
MARK = "▁"


class PieceTable:
    """Pieces, scores and bytes of a SentencePiece model with byte fallback.

    A unigram model's scores are used as they are.  A BPE model has merge ranks
    instead; they are turned into log-probabilities by Zipf's law.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        kinds = proto.ModelProto.SentencePiece
        ranks = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        self.prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        self.codes: dict[str, bytes] = {}
        self.scores: dict[str, float] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = [-1] * 256
        for n, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                value = int(p.piece[1:-1], 16)
                self.byte_ids[value] = n
                self.bytes.append(bytes([value]))
            elif p.type in (kinds.NORMAL, kinds.USER_DEFINED):
                text = p.piece.replace(MARK, " ")
                self.codes[text] = n.to_bytes(4, "little")
                self.scores[text] = -log(2.7 - p.score) if ranks else p.score
                self.bytes.append(text.encode())
            else:
                self.bytes.append(b"")
        if -1 in self.byte_ids:
            raise ValueError("the model has no byte fallback, so texts can't be restored exactly")
        # by the last three characters, how long the pieces are that end so
        ends: dict[str, set[int]] = {}
        for piece in self.scores:
            if len(piece) > 2:
                ends.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: tuple(sorted(lengths)) for end, lengths in ends.items()}
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        # spaces begin a word; a line break stands alone where no piece joins it to others
        alone = not any("\n" in p and len(p) > 1 for p in self.scores)
        crossing = any(" " in p.lstrip(" ") for p in self.scores)
        self.words = re.compile(r"(?s).+" if crossing else r" *[^ \n]+| +|\n" if alone else r" *[^ ]+| +")

    def encode_sorted(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each of the sorted ``words``, as little-endian 32-bit numbers."""
        unknown, get, lengths = self.unknown, self.scores.get, self.lengths.get
        best, begin, last = [0.0], [0], ""
        for word in words:
            same = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                same += 1
            del best[same + 1 :], begin[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                where = end - 1
                top = best[where] + get(word[where], unknown)
                if end > 1:
                    score = get(word[end - 2 : end])
                    if score is not None and best[end - 2] + score > top:
                        where = end - 2
                        top = best[where] + score
                    for length in lengths(word[end - 3 : end], ()) if end > 2 else ():
                        at = end - length
                        if at < 0:
                            break
                        score = get(word[at:end])
                        if score is not None and best[at] + score > top:
                            top, where = best[at] + score, at
                best.append(top)
                begin.append(where)
            last, found, end = word, [], len(word)
            while end:
                piece = word[begin[end] : end]
                found.append(self.codes.get(piece) or self._spelled(piece))
                end = begin[end]
            yield b"".join(reversed(found))

    def _spelled(self, text: str) -> bytes:
        return np.array([self.byte_ids[b] for b in text.encode()], "<i4").tobytes()

    def decode(self, ids: list[int]) -> bytes:
        text = b"".join(map(self.bytes.__getitem__, ids))
        return text[len(self.prefix) :]


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", verify: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids`` added: the best-scored pieces of each whole text.

    Null and empty texts have no pieces.  Characters without a piece become
    bytes.  With ``verify``, ``restored`` tells whether decoding the pieces gives
    back the text, null counting as empty.  Columns with the new names are replaced.
    """
    docs = docs.drop("piece_ids", "restored")
    new_columns = [F.array(F.lit(0)).alias("piece_ids"), F.lit(True).alias("restored")]
    schema = docs.select("*", *new_columns[: 1 + verify]).schema
    column = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = PieceTable(model), {}
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                texts = [table.words.findall(table.prefix + t) if (t := x.as_py()) else [] for x in part.column(column)]
                words = set().union(*texts)
                # most words are rare; those of the last documents are kept, which holds the common ones
                known = {w: known[w] for w in words & known.keys()}
                new = sorted(words - known.keys())
                known.update(zip(new, table.encode_sorted(new)))
                codes = [b"".join(map(known.__getitem__, found)) for found in texts]
                del texts, words, new
                ends = np.cumsum([0, *(len(c) // 4 for c in codes)])
                ids = pa.array(np.frombuffer(b"".join(codes), "<i4"))
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)
                columns = [*part.columns, ids]
                if verify:
                    decoded = (table.decode(np.frombuffer(c, "<i4").tolist()) for c in codes)
                    columns.append(pa.array([d == (x.as_py() or "").encode() for d, x in zip(decoded, part.column(column))]))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return docs.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded`` added: the text that ``piece_ids`` stand for.

    Null ids give a null text.  A column that is named ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    schema["decoded"].nullable = True
    column = encoded.columns.index("piece_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                texts = [table.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in part.column(column)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [f.name for f in schema])

    return encoded.mapInArrow(run, schema)
