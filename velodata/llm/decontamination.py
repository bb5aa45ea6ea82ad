"""Finding and removing passages of a benchmark that slipped into training texts.

Every benchmark item is cut into windows of ten consecutive words. A hash set of
the windows travels to the executors, and each document's own windows are looked
up in it. A rolling key rules out nearly all of them; what is left is compared
word by word. Marked passages can be cut out, or their documents dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.llm.tables import prepare_corpus, stored, table

WINDOW = 10
#: Windows sent to the executors at a time, in bytes of text. A larger benchmark takes several passes.
SET_BYTES = 32 << 20

#: Words are runs of digits, letters and all characters beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_HITS = "n_words long, n_hit long, spans array<struct<start:int,stop:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


class WindowSet:
    """Windows and the items that hold them, with a table that tells quickly which windows can't be among them."""

    def __init__(self, windows: list[bytes], items: list[list[str]]):
        self.items = dict(zip(windows, items))
        split = [window.split() for window in windows]
        self.ids = {word: i for i, word in enumerate({word for words in split for word in words}, 1)}
        self.weights = np.random.default_rng(1).integers(1, 1 << 63, max(map(len, split), default=1), np.uint64) | 1
        bits = max(16, (16 * len(windows)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.seen = {length: np.zeros(1 << bits, bool) for length in {len(words) for words in split}}
        for words in split:
            self.seen[len(words)][self._keys(words, len(words)) >> self.shift] = True

    def _keys(self, words: list[bytes], length: int) -> np.ndarray:
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.uint64, len(words))
        return np.lib.stride_tricks.sliding_window_view(ids, length) @ self.weights[:length]

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """First word, end and items of every window that occurs in ``words``."""
        for length, seen in self.seen.items():
            if len(words) >= length:
                for at in np.flatnonzero(seen[self._keys(words, length) >> self.shift]).tolist():
                    items = self.items.get(b" ".join(words[at:at + length]))
                    if items is not None:
                        yield at, at + length, items


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows with the ids of their items; an item of fewer words is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(b" ".join(words[at:at + window]), item)
                     for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist())
                     for words in [words_of(text)] if words for at in range(max(1, len(words) - window + 1))}
            windows, items = zip(*found) if found else ([], [])
            yield pa.record_batch([pa.array(windows, pa.binary()), pa.array(items, pa.string())], ["window", "item"])

    texts = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(cut, "window binary, item string")
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _scan(windows):
    """Add what one set of windows finds to what earlier sets found."""

    def judge(text: str | None, spans: list[dict], items: list[str]) -> tuple:
        words = words_of(text)
        hits = list(windows.value.find(words))
        if not hits and not spans:
            return len(words), 0, [], items
        places = np.array([match.span() for match in WORD.finditer(text)])
        marked = np.zeros(len(words) + 2, np.int8)  # one more at both ends, to see where runs start and stop
        for span in spans:
            first, stop = np.searchsorted(places[:, 0], [span["start"], span["stop"]])
            marked[first + 1:stop + 1] = 1
        for first, stop, _ in hits:
            marked[first + 1:stop + 1] = 1
        edges = np.flatnonzero(np.diff(marked))
        runs = [{"start": int(places[first, 0]), "stop": int(places[stop - 1, 1])}
                for first, stop in zip(edges[::2], edges[1::2])]
        return len(words), int(marked.sum()), runs, sorted({*items, *(item for hit in hits for item in hit[2])})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        for batch in batches:
            rows = [judge(*row) for row in zip(*(batch[name].to_pylist() for name in ("text", "spans", "items")))]
            n_words, n_hit, spans, items = zip(*rows) if rows else ([], [], [], [])
            yield pa.record_batch([
                batch["doc_id"], batch["text"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "n_hit", "spans", "items"])

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  set_bytes: int = SET_BYTES) -> DataFrame:
    """Mark the benchmark's passages in every document.

    Returns one row per input row: doc_id, text, n_words, n_hit (words inside
    an occurrence of any window), spans (the marked passages, struct(start,
    stop) in code points) and items (ids, as text, of the items found, sorted).

    Null and empty texts have no words. Items without words are never found, an
    item without an id marks words but is not listed, and items that share an id
    count as one. Repeated documents are judged each on their own. With an empty
    benchmark nothing is marked. At most ``set_bytes`` of windows, or one
    window, are broadcast at a time.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark, item_col, item_text_col, window), "benchmark-windows")
    size = windows.agg(F.sum(F.length("window") + 100 + F.aggregate(
        "items", F.lit(0), lambda n, item: n + F.length(item) + 50))).collect()[0][0] or 0
    sets = -(-size // set_bytes)
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    kind = found.schema["doc_id"].dataType.simpleString()
    for number in range(max(1, sets)):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(max(1, sets))) == number).toArrow()
        held = WindowSet(part["window"].to_pylist(), part["items"].to_pylist())
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(held)), f"doc_id {kind}, text string, {_HITS}")
        if number < sets - 1:  # a set at a time in the workers' memory
            found = stored(found, "benchmark-hits")
    return found


def cut_passages(found: DataFrame) -> DataFrame:
    """The result of :func:`find_passages` with the marked passages cut out of the texts; all rows stay."""
    starts, stops = F.col("spans.start"), F.col("spans.stop")
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), stops), F.concat(starts, F.array(F.length("text"))),
                      lambda start, stop: F.substring(F.col("text"), start + 1, stop - start))
    return found.withColumn("text", F.when(F.col("n_hit") > 0, F.array_join(gaps, "")).otherwise(F.col("text")))


def drop_contaminated(found: DataFrame, most: float = 0.0) -> DataFrame:
    """The documents of :func:`find_passages` in which at most the share ``most`` of the words is marked."""
    return found.where(F.col("n_hit") <= most * F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    prepare_corpus(spark)
    found = find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
