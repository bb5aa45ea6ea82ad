"""Removing repeated passages: lines and their sentences are kept once in the whole corpus.

Texts are cut at line breaks and after sentences. These units are normalised and
reduced to digests, and for each digest the smallest document id that holds it is
found. A unit is a repeat if a document with a smaller id, or an earlier place of
the same text, holds it. Consecutive repeats are cut out together if they are
long enough, so passages inside longer lines are found, while stock phrases that
stand alone stay. What was cut is reported by its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.functions.joins import join_small
from velodata.llm.tables import prepare_corpus, stored, table

#: Characters that consecutive repeats must have together, white space counted once.
LEAST_CHARS = 200

#: A unit ends with its line or sentence and the white space behind it.
UNIT_END = re.compile(r"(?:[.!?]\s|[\n。！？])\s*")

_REMOVED = "n_removed long, removed array<struct<start:int,stop:int>>, text string"


def units(text: str) -> list[tuple[int, int, int, bytes]]:
    """Start, end, length and digest of each unit; case and white space make no difference. Blank ones have length 0."""
    ends = [match.end() for match in UNIT_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    found, start = [], 0
    for end in ends:
        content = " ".join(text[start:end].lower().split())
        found.append((start, end, len(content), xxhash.xxh3_128_digest(content.encode())))
        start = end
    return found


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [list({digest for _, _, n, digest in units(text) if n}) for text in batch["text"].to_pylist()]
        rows = pa.array(held, pa.list_(pa.binary()))
        yield pa.record_batch([batch["doc_id"].take(rows.value_parent_indices()), rows.flatten()], ["doc_id", "digest"])


def repeated_spans(text: str, elsewhere: set[bytes], least_chars: int) -> list[tuple[int, int, int]]:
    """Runs of repeats, as start, end and number of units, given the digests that earlier documents hold."""
    runs, seen = [], set()
    start = end = count = chars = 0
    for first, last, n, digest in [*units(text), (0, 0, 1, b"")]:
        if not n:
            continue  # blank units neither make nor break a run
        if digest in elsewhere or digest in seen:
            start = start if count else first
            end, count, chars = last, count + 1, chars + n
            continue
        if count and chars >= least_chars:
            runs.append((start, end, count))
        count = chars = 0
        seen.add(digest)
    return runs


def _cut(least_chars: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        for batch in batches:
            numbers, removed, kept = [], [], []
            for text, elsewhere in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist()):
                runs = repeated_spans(text, set(elsewhere or ()), least_chars)
                numbers.append(sum(count for _, _, count in runs))
                removed.append([{"start": start, "stop": end} for start, end, _ in runs])
                edges = [0, *(edge for start, end, _ in runs for edge in (start, end)), len(text)]
                kept.append("".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([batch["doc_id"], pa.array(numbers, pa.int64()), pa.array(removed, pa.list_(span)),
                                   pa.array(kept, pa.string())], ["doc_id", "n_removed", "removed", "text"])

    return cut


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_chars: int = LEAST_CHARS) -> DataFrame:
    """Cut all passages of repeated lines and sentences that occur earlier in the corpus.

    Returns one row per input row: doc_id, n_removed (units cut), removed (spans
    struct(start, stop) of the original text in code points) and text, what is
    left. The document with the smallest id keeps a passage. Null texts count as
    empty. Rows that share an id never count as copies of each other, so none of
    them loses what no other document holds.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    held = stored(texts.where(F.col("doc_id").isNotNull()).mapInArrow(_digests, f"doc_id {kind}, digest binary"), "unit-digests")
    first = held.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Stored on its own, so that a digest of very many documents can be split in the join.
    first = stored(first.where("first < last").select("digest", "first"), "repeated-units")
    repeats = join_small(held, first, "digest").where(F.col("doc_id") > F.col("first"))
    repeats = repeats.groupBy("doc_id").agg(F.collect_set("digest").alias("repeats"))
    return texts.join(repeats, "doc_id", "left").mapInArrow(_cut(least_chars), f"doc_id {kind}, {_REMOVED}")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or place already holds."""
    return drop_repeated_lines(table(prepare_corpus(spark), data_dir, "documents"))
