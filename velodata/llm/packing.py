"""Packing documents of any length into training sequences of a fixed length.

Documents arrive one by one. Whole sequences are cut off long documents, and
the rest goes into a partially filled window. The window is chosen by its fill
level alone: among all levels the rest fits into, take the one that leaves the
smallest sum of squares of the numbers of windows per level. That keeps the
levels varied, so a fitting window is nearly always at hand. Windows that are
still partial when a task ends are joined and cut again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.llm.bpe import Encoder, Vocabulary, tokenizer_path, worker_encoder
from velodata.llm.tables import prepare_corpus, table

SEQUENCE = 2048
#: The id that ends every document.
END = 1
#: Partial windows held by a task; beyond it they are joined early (8 MB of ids at most).
OPEN_WINDOWS = 1024

#: Pieces handed from a worker to Spark at a time.
ROWS_AT_ONCE = 1000

_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Piece:
    """Consecutive ids of one document: where they start, and how many ids the document has."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id: int, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens))


class Packer:
    """Places pieces online and returns sequences, as lists of pieces, once they are full."""

    def __init__(self, size: int = SEQUENCE, open_windows: int = OPEN_WINDOWS):
        self.size, self.most, self.open = size, open_windows, 0
        self.levels = np.zeros(size + 1, np.int64)  # number of partial windows by fill level
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        n = len(piece.ids)
        if not n:
            return
        level = self.choose(n)
        window = self.windows[level].pop() if level else []
        window.append(piece)
        if level:
            self.levels[level] -= 1
            self.open -= 1
        if level + n == self.size:
            yield window
            return
        self.levels[level + n] += 1
        self.windows[level + n].append(window)
        self.open += 1
        if self.open > self.most:
            yield from self.join()

    def choose(self, n: int) -> int:
        """The level whose use changes the sum of squares least; 0 opens a window, ties go to the fullest."""
        room = self.size - n
        before, after = self.levels[:room + 1], self.levels[n:].copy()
        after[-1] = 0  # full windows leave
        # (a - 1)^2 + (b + 1)^2 - a^2 - b^2 for a window that moves from a level held by a to one held by b.
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[room] -= 1  # a window that gets full adds nothing
        allowed = before > 0
        allowed[0] = True
        change[~allowed] = np.iinfo(np.int64).max
        return int(room - change[::-1].argmin())

    def join(self) -> Iterator[list[Piece]]:
        """Empty all partial windows into full sequences and, for the last ids, sequences of powers of two."""
        pieces = [piece for level in self.windows for window in level for piece in window]
        self.windows = [[] for _ in range(self.size)]
        self.levels[:] = 0
        self.open = 0
        left = sum(len(piece.ids) for piece in pieces)
        sequence, room = [], self._length(left)
        for piece in pieces:
            while len(piece.ids):
                part, piece = piece.cut(room)
                sequence.append(part)
                room -= len(part.ids)
                left -= len(part.ids)
                if not room:
                    yield sequence
                    sequence, room = [], self._length(left)

    def _length(self, left: int) -> int:
        return self.size if left >= self.size else 1 << left.bit_length() >> 1


def library_encoder(spec: bytes) -> Callable[[str], list[int]]:
    """A function from a text to its ids, with the vocabulary of a tokenizer file.

    The compiled splitter gives up on about a million blanks in a row. Such
    texts go through the streaming encoder, which needs no memory for them.
    """
    vocabulary = Vocabulary(spec)
    special = vocabulary.special
    ranks = {token: i for i, token in enumerate(vocabulary.tokens) if i not in special.values()}
    library = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return library.encode(text, allowed_special="all")
        except ValueError:
            parts = worker_encoder(spec, Encoder).encode([text])
            return np.frombuffer(b"".join(ids for _, ids in parts), "<u4").tolist()

    return encode


_WORKERS: dict[int, Callable[[str], list[int]]] = {}


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize every whole text, append ``end``, and pack the ids into sequences of ``size``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary file; its content
    travels to the executors. Returns the pieces: doc_id, start (ids of the
    document before the piece), length, ids (unsigned little-endian 32-bit
    integers), doc_tokens, sequence_id, offset (in the sequence). Every id lies
    in one piece. All sequences are full, but for a few at the end of a task
    that hold a smaller power of two. A null or empty text is a document of one
    id; rows that repeat an id are packed each on their own.
    """
    with open(tokenizer, "rb") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(spec.value)
        encode = _WORKERS.get(key) or _WORKERS.setdefault(key, library_encoder(spec.value))
        packer = Packer(size)

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = np.array([*encode(text), end], "<u4")
                    yield from packer.place(Piece(doc_id, 0, ids, len(ids)))
            yield from packer.join()

        rows, number = [], TaskContext.get().partitionId() << 32
        for sequence in sequences():
            at = 0
            for piece in sequence:
                rows.append((piece.doc_id, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens, number, at))
                at += len(piece.ids)
            number += 1
            if len(rows) >= ROWS_AT_ONCE:
                yield pd.DataFrame(rows, columns=_COLUMNS)
                rows = []
        yield pd.DataFrame(rows, columns=_COLUMNS)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInPandas(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, each piece with a checksum of its ids."""
    pieces = pack_documents(table(prepare_corpus(spark), data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
