"""Byte-pair encoding and decoding as streams that need little memory.

Encoding. Merges never cross the pieces that the split pattern makes, and most
pieces are short words that recur, so their ids are remembered. A piece of any
length, such as megabytes of letters without a blank, runs through a
transducer: it holds a window of bytes, merges within it, and emits the tokens
that no later byte can change. How many bytes decide that follows from the
merge list alone (:func:`sufficient_lookahead`).

Decoding. Tokens are byte strings that may end inside a character; a state
machine keeps the unfinished bytes until the next token completes them.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.llm.tables import prepare_corpus, table

TOKENIZER_FILE = "byte_bpe_50k.json"

# Unicode white space, spelled out because libraries disagree about control characters.
_BLANKS = "\t-\r \x85\xa0  -     　"
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANKS}\p{{L}}\p{{N}}]+"
                       rf"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
_LONE_BLANK = regex.compile(rf"(?<=[^{_BLANKS}]) (?=[^{_BLANKS}])")
_BLANK_EDGE = regex.compile(rf"\A(\Z|[{_BLANKS}])|[{_BLANKS}]\Z")

#: Characters of a text that are cut into words at a time.
SLICE = 1 << 16
#: Words whose ids are remembered by a worker, and the longest such word.
REMEMBERED, LONGEST_WORD = 600_000, 64
#: Characters whose unknown words are learnt together.
TOGETHER = 1 << 20
#: Characters that the transducer takes in at a time.
STEP = 2048
_NO_MERGE = 1 << 40


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, and merges as (left id, right id) -> (rank, merged id)."""

    def __init__(self, spec: bytes):
        read = json.loads(spec)
        letters = byte_letters()
        ids = read["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.tokens = [b""] * (1 + max(max(ids.values()), *self.special.values(), 0))
        for token, i in ids.items():
            self.tokens[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.bytes = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, pair in enumerate(read["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = rank, ids[left + right]


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after a token's end that settle whether the token stays as it is.

    A merge (a, b) fails only if the end of b is taken earlier by a merge to
    its right. That one has a smaller rank and can itself fail only through a
    still smaller one further right, so such chains end. Going through the
    merges by rank gives the farthest byte that each can depend on.
    """
    parts = {merged: (rank, left, right) for (left, right), (rank, merged) in vocabulary.merges.items()}
    ranks: dict[int, list[int]] = {}   # by left token: ranks of its merges, rising
    reaches: dict[int, list[int]] = {}  # and the largest reach up to each
    farthest = 0
    for (left, right), (rank, _) in sorted(vocabulary.merges.items(), key=lambda x: x[1]):
        beyond, end, before = 0, right, rank
        while True:  # b, its right half, the right half of that: each may be taken before it joins
            if (at := bisect_left(ranks.get(end, []), before)) > 0:
                beyond = max(beyond, reaches[end][at - 1])
            if end not in parts:
                break
            before, _, end = parts[end]
        reach = len(vocabulary.tokens[right]) + beyond
        ranks.setdefault(left, []).append(rank)
        reaches.setdefault(left, []).append(max(reach, reaches.get(left, [0])[-1] if reaches.get(left) else 0))
        farthest = max(farthest, reach)
    return farthest


class Encoder:
    """Encodes texts into little-endian unsigned 32-bit ids."""

    def __init__(self, spec: bytes):
        self.vocabulary = Vocabulary(spec)
        self.lookahead = sufficient_lookahead(self.vocabulary)
        self.known: dict[str, bytes | None] = {}
        pairs = sorted((left << 32 | right, rank, new) for (left, right), (rank, new) in self.vocabulary.merges.items())
        self._pairs, self._ranks, self._made = np.array(pairs or [(-1, 0, 0)], np.int64).T.copy()
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def merged(self, data: bytes) -> list[int]:
        """The tokens of one piece, by applying the merge of the smallest rank until none is left."""
        merges, ids = self.vocabulary.merges, [self.vocabulary.bytes[b] for b in data]
        if len(ids) > 48:
            return self._merged_long(ids)
        while len(ids) > 1:
            found = [merges[pair] for pair in zip(ids, ids[1:]) if pair in merges]
            if not found:
                break
            rank, new = min(found)
            out, i, last = [], 0, len(ids) - 1
            while i <= last:
                if i < last and merges.get((ids[i], ids[i + 1]), (-1,))[0] == rank:
                    out.append(new)
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of possible merges and links between neighbours."""
        merges, n = self.vocabulary.merges, len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heap = [(rank, i, new, pair) for rank, new, i, pair in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = new, None
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (ids[a], ids[b]) in merges:
                    rank, made = merges[ids[a], ids[b]]
                    heapq.heappush(heap, (rank, a, made, (ids[a], ids[b])))
        return [i for i in ids if i is not None]

    def transduce(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Tokens of one piece that arrives in chunks, each emitted once no later byte can change it."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) <= 2 * self.lookahead:
                continue
            ids, end, count = self.merged(held), 0, 0
            for i in ids:
                if end + len(self.vocabulary.tokens[i]) > len(held) - self.lookahead:
                    break
                end += len(self.vocabulary.tokens[i])
                count += 1
            yield ids[:count]
            held = held[end:]
        yield self.merged(held)

    def merged_together(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many short pieces: each round applies one merge to every piece that has one left."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max(initial=1)) + 1
        ids = np.full((len(pieces), width), -1, np.int64)
        ids[np.arange(width) < lengths[:, None]] = np.array(self.vocabulary.bytes)[
            np.frombuffer(b"".join(pieces), np.uint8)]
        done, rows, at = ids.copy(), np.arange(len(pieces)), np.arange(width)
        left = lengths.copy()
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            first = ranks.argmin(axis=1)
            open_ = ranks[np.arange(len(rows)), first] < _NO_MERGE
            done[rows[~open_]] = ids[~open_]
            rows, ids, ranks, first = rows[open_], ids[open_], ranks[open_], first[open_]
            if not len(rows):
                break
            each = np.arange(len(rows))
            new = self._made[np.searchsorted(self._pairs, ids[each, first] << 32 | ids[each, first + 1])]
            from_ = np.minimum(at + (at > first[:, None]), width - 1)
            ids = np.take_along_axis(ids, from_, 1)
            ids[each, first] = new
            ids[:, -1] = -1
            ranks = np.take_along_axis(ranks, from_[:, :-1].clip(max=width - 2), 1)
            ranks[:, -1] = _NO_MERGE
            ranks[each, first] = self._rank(new, ids[each, first + 1])
            inner = np.flatnonzero(first)
            ranks[inner, first[inner] - 1] = self._rank(ids[inner, first[inner] - 1], new[inner])
            left[rows] -= 1
        packed = done[at < left[:, None]].astype("<u4").tobytes()
        ends = (np.cumsum(left) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        found = np.searchsorted(self._pairs, pair).clip(max=len(self._pairs) - 1)
        return np.where((self._pairs[found] == pair) & (right >= 0), self._ranks[found], _NO_MERGE)

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids of words with a blank in front; None for those that can't be cut off at blanks."""
        split, short = {}, {}
        for word in words:
            if len(word) > LONGEST_WORD or _BLANK_EDGE.search(word):
                self.known[word] = None
            else:
                split[word] = pieces = [p.encode() for p in _PIECE.findall(" " + word)]
                short.update(dict.fromkeys(pieces))
        # Pieces of similar length together, so that little of the arrays is padding.
        ordered = sorted(short, key=len)
        for i in range(0, len(ordered), 4096):
            part = ordered[i:i + 4096]
            short.update(zip(part, self.merged_together(part)))
        self.known.update((word, b"".join(map(short.__getitem__, pieces))) for word, pieces in split.items())

    def _pieces(self, text: str) -> Iterator[bytes]:
        """Ids of any stretch of text, piece by piece."""
        for piece in _PIECE.finditer(text):
            a, b = piece.span()
            chunks = (text[i:min(i + STEP, b)].encode() for i in range(a, b, STEP))
            for ids in self.transduce(chunks):
                yield np.array(ids, "<u4").tobytes()

    def _stretches(self, texts: Iterable[str]) -> Iterator[tuple[int, str | int]]:
        """The texts' numbers with stretches that are encoded on their own, or ids of special tokens."""
        for n, text in enumerate(texts):
            at = 0
            for special in [*self._special.finditer(text), None]:
                end = special.start() if special else len(text)
                while at < end:
                    # A lone blank starts a word, so the text can be cut before it.
                    cut = _LONE_BLANK.search(text, at + SLICE, end) if end - at > SLICE else None
                    stop = cut.start() if cut else end
                    yield n, text[at:stop]
                    at = stop
                if special:
                    yield n, self.vocabulary.special[special[0]]
                    at = special.end()

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """(number of the text, packed ids) in order, in one or more parts for each text that isn't empty."""
        held, size = [], 0
        for n, stretch in self._stretches(texts):
            held.append((n, stretch))
            size += 1 if isinstance(stretch, int) else len(stretch)
            if size >= TOGETHER:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, held: list[tuple[int, str | int]]) -> Iterator[tuple[int, bytes]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # What precedes the first blank has none in front and is encoded apart.
        cut = [(n, None, s) if isinstance(s, int) else (n, s, s.split(" ")) for n, s in held]
        self.learn(set().union(*(words[1:] for _, text, words in cut if text is not None)) - self.known.keys())
        for n, text, words in cut:
            if text is None:
                yield n, struct.pack("<I", words)
                continue
            ids = [*map(self.known.get, words[1:])]
            if None in ids or _BLANK_EDGE.search(words[0]) and text[0] != " ":
                for part in self._pieces(text):  # several blanks in a row, or a very long word
                    yield n, part
            else:
                first = b"".join(self._pieces(words[0])) if words[0] else b""
                yield n, first + b"".join(ids)


class Decoder:
    """Turns ids back into text, part by part."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Text that the ids complete; ``final`` also ends an unfinished character."""
        return self.state.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


class _Digests:
    """Digests of a text's ids and of the text decoded from them, growing with each part."""

    def __init__(self, vocabulary: Vocabulary):
        self.decoder, self.n = Decoder(vocabulary), 0
        self.ids, self.text = hashlib.sha256(), hashlib.sha256()

    def add(self, ids: list[int], decimal) -> None:
        self.ids.update(("," * bool(self.n) + ",".join(map(decimal, ids))).encode())
        self.text.update(self.decoder.feed(ids).encode())
        self.n += len(ids)

    def final(self) -> tuple[int, str, str]:
        self.text.update(self.decoder.feed((), final=True).encode())
        return self.n, self.ids.hexdigest(), self.text.hexdigest()


_WORKERS: dict[tuple, Encoder] = {}


def worker_encoder(spec: bytes, kind: type[Encoder] = Encoder) -> Encoder:
    """This worker's encoder, kept between tasks."""
    key = kind, hash(spec)
    if key not in _WORKERS:
        _WORKERS[key] = kind(spec)
    return _WORKERS[key]


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids, and report digests of both.

    ``tokenizer`` is the path of a byte-level BPE vocabulary file; its content
    travels to the executors. Returns doc_id, n_tokens, ids_sha256 (decimal ids
    joined by commas) and decoded_sha256 (decoded text in UTF-8), one row per
    input row. Null texts count as empty and have no tokens. Special tokens
    written out in a text become their ids.
    """
    with open(tokenizer, "rb") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(spec.value)
        decimal = [str(i) for i in range(len(encoder.vocabulary.tokens))].__getitem__
        for batch in batches:
            out = [_Digests(encoder.vocabulary) for _ in range(len(batch))]
            for n, ids in encoder.encode(batch["text"]):
                out[n].add(np.frombuffer(ids, "<u4").tolist(), decimal)
            yield pd.DataFrame([(i, *digests.final()) for i, digests in zip(batch["doc_id"], out)],
                               columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary that TOKENIZER_DIR holds."""
    return round_trip(table(prepare_corpus(spark), data_dir, "documents"), tokenizer_path())
