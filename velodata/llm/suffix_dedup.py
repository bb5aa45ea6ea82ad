"""Removing long strings that occur earlier in the corpus, found with suffix arrays.

Every string of LENGTH bytes has an anchor: the piece of GRAM bytes in it with
the smallest hash. Equal strings have equal anchors, so only strings whose
anchor occurs twice in the corpus can be repeats; all others drop out early.

Each shard sorts the suffixes of what is left of its documents and reads repeats
off the common prefixes of neighbours. The first occurrences of a shard then
meet those of other shards, dealt out by anchor. There, the sorted strings of
all shards are merged, and binary search finds the earliest owner of each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.functions.joins import join_small
from velodata.llm.tables import prepare_corpus, stored, table

#: Bytes of a string that may occur once only.
LENGTH = 100
#: Bytes of an anchor.
GRAM = 32
#: Bytes whose suffixes are sorted together.
SHARD = 1 << 21
#: Segments of other shards that are merged at a time.
MERGED = 8192
#: Segments of one anchor that a single task merges; strings under a more frequent anchor are dealt out one by one.
FREQUENT = 16384
#: Rows about documents that are sent to every task at most; more are joined by shuffling.
SMALL = 400_000

_A, _B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _A
    return x ^ (x >> _HALF)


def _words(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) - 7, f"{order}u8", data, strides=(1,))


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all strings of LENGTH bytes, as runs of starts: first start of each run, and its anchor."""
    starts, anchors = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for at in range(0, len(data) - LENGTH + 1, SHARD):
        part = np.ascontiguousarray(data[at:at + SHARD + LENGTH - 1])
        eight = _words(part)
        sixteen = _mixed(eight[:-8]) + eight[8:] * _B
        grams = _mixed(_mixed(sixteen[:-16]) + sixteen[16:] * _B)
        # The first smallest of the next 2, 4, 8, ... grams, then of all that lie in a string.
        ahead, width, inside = np.zeros(len(grams), np.uint8), 1, LENGTH - GRAM + 1
        while width < inside:
            step = min(width, inside - width)
            stay = grams[:-step] <= grams[step:]
            ahead = np.where(stay, ahead[:-step], ahead[step:] + np.uint8(step))
            grams = np.minimum(grams[:-step], grams[step:])
            width += step
        first = np.flatnonzero(np.concatenate([[True], ahead[1:] + np.uint8(1) != ahead[:-1]]))
        starts.append(first + at)
        anchors.append(grams[first])
    return np.concatenate(starts), np.concatenate(anchors)


def suffix_array(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``length`` bytes at least.

    Starts from the order of the first eight bytes. Each round doubles the sorted
    length, using the ranks of the suffixes that begin where the sorted part
    ends, and only sorts groups that are still tied.
    """
    n = len(data)
    keys = _words(np.concatenate([data, np.zeros(8, np.uint8)]), ">")[:n].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    sorted_ = keys[order]
    new = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])[:n]
    tied = np.arange(n)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1  # behind the end
    done = 8
    while True:
        # A suffix ranks as the first of its group; only groups of several go on.
        first = np.maximum.accumulate(np.where(new, tied, 0))
        rank[order[tied]] = first
        open_ = ~(new & np.append(new[1:], True))
        tied, first = tied[open_], first[open_]
        if done >= length or not len(tied):
            return order
        suffixes = order[tied]
        keys = first * (n + 2) + rank[np.minimum(suffixes + done, n)] + 1
        by = np.argsort(keys, kind="stable")
        order[tied], keys = suffixes[by], keys[by]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, longest: int = 4096) -> np.ndarray:
    """For each rank, how many bytes the suffix shares with the one before it, ``longest`` at most.

    A suffix shares at most one byte less than the suffix one byte before it,
    and exactly that if both have the same neighbour. So bytes are compared only
    where the neighbours change, and at regular places in long matches.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)  # by start: the neighbour's start
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (before != np.concatenate([[-2], before[:-1]]) + 1) | (at % (longest // 2) == 0) | (before < 0)
    heads = np.flatnonzero(fresh)
    shared = np.zeros(len(heads), np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = _words(padded)
    going = np.flatnonzero(before[heads] >= 0)
    while len(going):
        a, b = heads[going] + shared[going], before[heads[going]] + shared[going]
        inside = np.maximum(a, b) + 8 <= n
        same = np.zeros(len(going), bool)
        same[inside] = eight[a[inside]] == eight[b[inside]]
        stop = going[~same]
        for _ in range(8):  # the last bytes, one by one
            a, b = heads[stop] + shared[stop], before[heads[stop]] + shared[stop]
            stop = stop[(np.maximum(a, b) < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])]
            shared[stop] += 1
        going = going[same]
        shared[going] += 8
        going = going[shared[going] < longest]
    run = np.cumsum(fresh) - 1
    by_start = np.maximum(shared[run] - (at - heads[run]), 0)
    return by_start[order]


def repeats(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the string of ``length`` bytes at each of ``starts`` also begins at an earlier one of them."""
    order = suffix_array(data, length)
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(common_prefixes(data, order) < length)
    own = group[starts]
    first = np.full(own.max(initial=0) + 1, len(data), np.int64)
    np.minimum.at(first, own, starts)
    return first[own] < starts


def _spans(numbers: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
    """First and last of all runs of consecutive numbers with the same label."""
    if not len(numbers):
        return []
    cut = np.flatnonzero((np.diff(numbers) != 1) | (np.diff(label[numbers]) != 0))
    return [*zip(numbers[np.append(0, cut + 1)].tolist(), numbers[np.append(cut, len(numbers) - 1)].tolist())]


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def _anchors(buckets: int):
    """Pairs of anchor and document, packed by bucket. Anchors repeated within a batch need no further check."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchor_runs(_bytes(text))[1], return_counts=True) for text in batch["text"]]
            anchors = np.concatenate([np.empty(0, np.uint64), *[a for a, _ in found]])
            docs = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(a) for a, _ in found])
            again = np.concatenate([np.empty(0, bool), *[c > 1 for _, c in found]])
            order = np.argsort(anchors, kind="stable")
            anchors, docs, again = anchors[order], docs[order], again[order]
            new = np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)]
            number = np.cumsum(new) - 1
            twice = (np.bincount(number) > 1) | (np.bincount(number, again) > 0) if len(anchors) else np.empty(0, bool)
            known = twice[number] if len(anchors) else again
            rows = [(-1 - part, anchors[known][at:at + 65536], docs[known][at:at + 65536], np.empty(0, bool))
                    for part, at in enumerate(range(0, int(known.sum()), 65536))]
            # One row of each anchor goes to its bucket, to be held against other batches.
            asked = np.flatnonzero(new)
            bucket = (anchors[asked] % np.uint64(buckets)).astype(np.int64)
            asked, bucket = asked[np.argsort(bucket, kind="stable")], np.sort(bucket)
            rows += [(int(bucket[at]), anchors[part], docs[part], known[part])
                     for at, part in zip(np.append(0, np.flatnonzero(np.diff(bucket)) + 1),
                                         np.split(asked, np.flatnonzero(np.diff(bucket)) + 1)) if len(part)]
            yield pd.DataFrame([(b, *(x.tobytes() for x in columns)) for b, *columns in rows],
                               columns=["bucket", "anchors", "docs", "known"])

    return run


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose anchor occurs twice. Rows arrive sorted by bucket."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for bucket, group in itertools.groupby(rows, key=lambda row: row.bucket):
        if bucket < 0:
            for row in group:
                yield pd.DataFrame({"doc_id": np.frombuffer(row.docs, np.int64), "anchor": np.frombuffer(row.anchors, np.int64)})
            continue
        group = list(group)
        anchors = np.frombuffer(b"".join(row.anchors for row in group), np.int64)
        docs = np.frombuffer(b"".join(row.docs for row in group), np.int64)
        open_ = ~np.frombuffer(b"".join(row.known for row in group), bool)
        order = np.argsort(anchors, kind="stable")
        same = anchors[order][1:] == anchors[order][:-1]
        twice = np.zeros(len(anchors), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        yield pd.DataFrame({"doc_id": docs[twice & open_], "anchor": anchors[twice & open_]})


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats within each shard as spans, and first occurrences as segments under their anchors."""

    def pieces() -> Iterator[tuple]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = _bytes(row.text)
                starts, anchors = anchor_runs(data)
                if not len(starts):
                    continue
                stops = np.append(starts[1:], len(data) - LENGTH + 1)
                wanted = np.flatnonzero(np.isin(anchors, np.asarray(row.anchors, np.int64).view(np.uint64)))
                # Neighbouring runs make one piece, up to the size of a shard.
                for part in np.split(wanted, np.flatnonzero(np.diff(wanted) != 1) + 1):
                    if len(part):
                        for i in range(int(starts[part[0]]), int(stops[part[-1]]), SHARD):
                            end = min(i + SHARD, int(stops[part[-1]]))
                            inner = part[(stops[part] > i) & (starts[part] < end)]
                            yield row.doc_id, i, data[i:end + LENGTH - 1], np.maximum(starts[inner], i), anchors[inner]

    def judged(held: list[tuple]) -> pd.DataFrame:
        # Documents arrive in any order; the smallest id keeps a string.
        held = sorted(held, key=lambda piece: piece[:2])
        lengths = np.array([len(piece) for _, _, piece, _, _ in held])
        offsets = np.cumsum(lengths) - lengths
        strings = np.concatenate([np.arange(o, o + n - LENGTH + 1) for o, n in zip(offsets, lengths)])
        again = repeats(np.concatenate([piece for _, _, piece, _, _ in held]), strings)
        out, seen = [], 0
        for doc_id, at, piece, starts, anchors in held:
            own = again[seen:seen + len(piece) - LENGTH + 1]
            seen += len(own)
            run = np.zeros(len(own), np.int64)
            run[starts[1:] - at] = 1
            run = np.cumsum(run)
            raw = piece.tobytes()
            out += [(doc_id, at + a, at + b + LENGTH, None, None) for a, b in _spans(np.flatnonzero(own), run * 0)]
            out += [(doc_id, at + a, at + b + LENGTH, int(anchors[run[a]].view(np.int64)), raw[a:b + LENGTH])
                    for a, b in _spans(np.flatnonzero(~own), run)]
        return pd.DataFrame(out, columns=["doc_id", "start", "stop", "anchor", "segment"]).astype({"anchor": "Int64"})

    held, size = [], 0
    for piece in pieces():
        held.append(piece)
        size += len(piece[2])
        if size >= SHARD:
            yield judged(held)
            held, size = [], 0
    if held:
        yield judged(held)


def merge_segments(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of the strings that also lie in an earlier segment with the same anchor."""
    rows = rows.sort_values(["doc_id", "start"], ignore_index=True)
    copy = rows.duplicated(["anchor", "segment"])
    found = [rows.loc[copy, ["doc_id", "start", "stop"]]]
    rows = rows[~copy]
    rows = rows[rows.duplicated("anchor", keep=False)]
    if len(rows):
        data = np.frombuffer(b"".join(rows["segment"]), np.uint8)
        lengths = rows["segment"].str.len().to_numpy(np.int64)
        offsets, count = np.cumsum(lengths) - lengths, lengths - LENGTH + 1
        owner = np.repeat(np.arange(len(rows)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        # A last byte of 1 keeps zero bytes at the end of a string.
        strings = np.ones((len(owner), LENGTH + 1), np.uint8)
        strings[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[offsets[owner] + inner]
        strings = strings.view(f"S{LENGTH + 1}").ravel()
        merged, first = np.unique(strings, return_index=True)
        later = np.flatnonzero(first[np.searchsorted(merged, strings)] < np.arange(len(strings)))
        doc_ids, starts = rows["doc_id"].to_numpy(np.int64), rows["start"].to_numpy(np.int64)
        found.append(pd.DataFrame([(doc_ids[owner[a]], starts[owner[a]] + inner[a], starts[owner[a]] + inner[b] + LENGTH)
                                   for a, b in _spans(later, owner)], columns=["doc_id", "start", "stop"]))
    return pd.concat(found).astype("int64")


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the segments of all shards, some anchors at a time. Rows arrive sorted by anchor."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True)
        if len(held) >= MERGED:
            last = held["anchor"] == held["anchor"].iloc[-1]  # may go on in the next batch
            if not last.all():
                yield merge_segments(held[~last])
                held = held[last]
    if len(held):
        yield merge_segments(held)


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of each string of the segments, with its place."""
    for batch in batches:
        for at in range(0, len(batch), MERGED):
            rows = batch.iloc[at:at + MERGED]
            places = [(row.doc_id, row.start + i, xxhash.xxh3_128_digest(row.segment[i:i + LENGTH]))
                      for row in rows.itertuples(index=False) for i in range(len(row.segment) - LENGTH + 1)]
            yield pd.DataFrame(places, columns=["doc_id", "start", "digest"])


def _repeated_strings(segments: DataFrame) -> DataFrame:
    """Spans of the strings that also start earlier, for anchors with too many segments for one task.

    Such an anchor is a common line with different text around it, so most of its
    strings differ. Dealt out by their digests, they are spread over all tasks, and
    a string that many documents share is reduced before it is shuffled.
    """
    strings = stored(segments.select("doc_id", "start", "segment").mapInPandas(
        _strings, "doc_id long, start long, digest binary"), "strings")
    place = F.struct("doc_id", "start")
    first = strings.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = join_small(strings, stored(first.select("digest", "first"), "first-strings"), "digest").where(place > F.col("first"))
    return later.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def _one_row_per_id(docs: DataFrame) -> DataFrame | None:
    """``docs`` with a number in place of each id, in the order of the ids, if ids repeat or are missing; else None."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return None
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return stored(ordered.select(F.monotonically_increasing_id().alias("number"), "doc_id", "text"), "numbered")


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte that lies in a string of LENGTH bytes which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Texts are judged as UTF-8 bytes and as they come in, not as what is left of
    them. Returns one row per input row: doc_id, n_bytes, n_removed, removed
    (maximal spans struct(start, stop) in bytes) and kept (the remaining bytes;
    a cut may fall inside a character). Null texts are empty, and texts shorter
    than LENGTH stay whole. Rows that repeat an id count as documents of their
    own, in the order of their texts, so one of several equal rows keeps its
    text. Rows without an id come last.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    numbered = _one_row_per_id(texts)
    if numbered is None:
        return _without_repeats(texts)
    cut = _without_repeats(numbered.select(F.col("number").alias("doc_id"), "text"))
    ids = numbered.select("number", F.col("doc_id").alias("id"))
    return cut.join(ids, cut["doc_id"] == ids["number"]).select(F.col("id").alias("doc_id"), *cut.columns[1:])


def _without_repeats(texts: DataFrame) -> DataFrame:
    """What :func:`drop_repeated_strings` returns, for unique ids."""
    buckets = 8 * texts.rdd.getNumPartitions()
    pairs = texts.mapInPandas(_anchors(buckets), "bucket long, anchors binary, docs binary, known binary")
    repeated = pairs.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_repeated, "doc_id long, anchor long")
    asked = stored(repeated.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "anchors")
    judged = stored(join_small(texts, asked, "doc_id", max_rows=SMALL).mapInPandas(
        _shards, "doc_id long, start long, stop long, anchor long, segment binary"), "segments")
    segments = judged.where("anchor is not null")
    frequent = stored(segments.groupBy("anchor").count().where(F.col("count") > FREQUENT).select("anchor"), "frequent-anchors")
    split = not frequent.isEmpty()
    others = join_small(segments, frequent, "anchor", "left_anti") if split else segments
    across = others.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _merged, "doc_id long, start long, stop long")
    if split:
        across = across.union(_repeated_strings(join_small(segments, frequent, "anchor", "left_semi")))
    spans = stored(judged.where("anchor is null").select("doc_id", "start", "stop").union(across)
                   .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")), "repeats")
    return join_small(texts, spans, "doc_id", "left", SMALL).select("doc_id", *_cut(F.col("text").cast("binary"), F.col("spans")))


def _cut(data: Column, spans: Column) -> list[Column]:
    """n_bytes, n_removed, removed and kept for sorted spans that may overlap."""
    kind = "array<struct<start:bigint,stop:bigint>>"
    # Overlapping and touching spans become one: the last of the list grows.
    joined = F.aggregate(spans, F.expr(f"cast(array() as {kind})"), lambda done, span: F.when(
        (F.size(done) > 0) & (span["start"] <= F.element_at(done, -1)["stop"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["stop"], span["stop"]).alias("stop")))))
        .otherwise(F.array_append(done, span)))
    removed = F.coalesce(joined, F.expr(f"cast(array() as {kind})"))
    n_removed = F.aggregate(removed, F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(removed, lambda s: s["stop"]))
    starts = F.concat(F.transform(removed, lambda s: s["start"]), F.array(F.octet_length(data).cast("long")))
    kept = F.aggregate(F.arrays_zip(ends.alias("a"), starts.alias("b")), F.lit(b""), lambda out, gap: F.concat(
        out, F.substring(data, (gap["a"] + 1).cast("int"), (gap["b"] - gap["a"]).cast("int"))))
    return [F.octet_length(data).cast("long").alias("n_bytes"), n_removed.alias("n_removed"), removed.alias("removed"),
            F.when(spans.isNull(), data).otherwise(kept).alias("kept")]


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 100 bytes that occur earlier, as counts and a digest."""
    return drop_repeated_strings(table(prepare_corpus(spark), data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
