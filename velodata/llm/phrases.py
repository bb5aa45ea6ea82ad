"""Mining the phrases of a corpus by set-oriented joins of occurrence relations.

An occurrence relation lists where the phrases of one length start, sorted by
place, and is kept as a table. Joining it with itself at adjacent places gives
all phrases that are one word longer; these are counted, and only occurrences of
frequent ones enter the next relation. Places are numbered so that a gap lies
between two pieces of text, so adjacent places never belong to different pieces.

A word is known by a 64-bit key, a hash. If a frequent word shares its key with
another word, the counts are spoilt, and the whole run starts over with other keys.
In a relation, a phrase is known by its number among the frequent phrases of its
length. The key of a longer phrase is made from the numbers of its two parts, so
it belongs to no other phrase, and one count of these keys is all it takes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velodata.llm.tables import prepare_corpus, stored, table

LONGEST, LEAST = 5, 100
#: Phrases listed for each language.
LISTED = 2000

#: Words or pairs that a worker holds before it hands over what it counted, and words whose keys it remembers.
HELD = 1 << 17
#: Words in a block of a relation. A reader holds many blocks at once, and a page of a file a hundred or more.
BLOCK = 1 << 12
#: Bytes of a row group of a relation. Reading unpacks a whole group in each task, to several times its size.
GROUP_BYTES = 8 << 20
#: Rows that a worker returns at a time.
SLICE = 1 << 16
#: Bytes handed to a worker at a time. Its tables come on top, so this is less than for other jobs.
BATCH_BYTES = 4 << 20

#: Characters that end a piece of text become this word, which no piece can hold.
_BREAK = b"."
_SPACED = bytes(0x0A if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b for b in range(256)).lower()
_RELATION = "place array<int>, phrase array<int>"


class PhraseKeyClash(Exception):
    """Two words have the same key, and at least one of them may be frequent."""


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, with a single ``.`` wherever a piece ends."""
    return (text or "").encode().translate(_SPACED).replace(b"\n", b" . ").split()


def _sliced(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (rows.slice(at, SLICE) for at in range(0, rows.num_rows, SLICE))


def _count_words(seed: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            rows = [(lang, word, _word_key(lang, word, seed), n) for lang, words in held.items()
                    for word, n in words.items() if word != _BREAK]
            columns = list(zip(*rows)) or [[]] * 4
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(
                columns, (pa.string(), pa.binary(), pa.int64(), pa.int64()))], ["lang", "word", "phrase", "n"])

        held: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                held.setdefault(lang, Counter()).update(words_and_breaks(text))
            if sum(map(len, held.values())) > HELD:
                yield from _sliced(counted())
                held = {}
        yield from _sliced(counted())

    return count


def _word_key(lang: str, word: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b"\0" + word, seed) - (1 << 63)


class _Numbers(dict):
    """Numbers of the words of a language, looked up once for each word held; -1 for breaks and infrequent words."""

    def __init__(self, lang: str, seed: int, frequent: np.ndarray):
        super().__init__({_BREAK: -1})
        self.lang, self.seed, self.frequent = lang, seed, frequent

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD:
            self.clear()
            self[_BREAK] = -1
        key = _word_key(self.lang, word, self.seed)
        at = int(self.frequent.searchsorted(key))
        self[word] = number = at if at < len(self.frequent) and self.frequent[at] == key else -1
        return number


def _relation(place: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
    """One row of a relation: a block of occurrences."""
    return pa.record_batch([pa.ListArray.from_arrays([0, len(place)], column) for column in (place, phrase)],
                           ["place", "phrase"])


def _find_words(seed: int, frequent):
    def block(texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        phrases = np.concatenate(texts)
        kept = np.flatnonzero(phrases >= 0)
        if len(kept):
            yield _relation(kept.astype(np.int32), phrases[kept])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, _Numbers] = {}
        held, size = [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                lang = lang.as_py()
                known = numbers.get(lang) or numbers.setdefault(lang, _Numbers(lang, seed, frequent.value))
                words = words_and_breaks(text.as_py())
                words.append(_BREAK)
                held.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size > BLOCK:
                    yield from block(held)
                    held, size = [], 0
        if held:
            yield from block(held)

    return find


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for place, phrase in zip(batch["place"], batch["phrase"]):
            yield place.values.to_numpy(), phrase.values.to_numpy()


def _adjacent(place: np.ndarray, phrase: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge-join of a sorted block with itself, one place on: places and keys of phrases made from ``parts`` parts."""
    at = np.flatnonzero(np.diff(place) == 1)
    return place[at], phrase[at].astype(np.int64) * parts + phrase[at + 1]


def _count_longer(parts: int):
    """Counts of longer phrases by their keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            return _sliced(pa.record_batch([*np.unique(np.concatenate(held), return_counts=True)], ["phrase", "n"]))

        held, size = [], 0
        for place, phrase in _blocks(batches):
            held.append(_adjacent(place, phrase, parts)[1])
            size += len(held[-1])
            if size > 16 * SLICE:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    return count


def _add_parts(parts):
    """Adds the keys of both parts to counted phrases."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first, last = np.divmod(batch["phrase"].to_numpy(), len(parts.value))
                yield pa.record_batch([batch["phrase"], pa.array(parts.value[first]), pa.array(parts.value[last]), batch["n"]],
                                      ["phrase", "first", "last", "n"])

    return add


def _extend(parts: int, frequent):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, phrase in _blocks(batches):
            place, longer = _adjacent(place, phrase, parts)
            number = frequent.value.searchsorted(longer)
            kept = np.flatnonzero(frequent.value.take(number, mode="clip") == longer) if len(frequent.value) else []
            if len(kept):
                yield _relation(place[kept], number[kept].astype(np.int32))

    return extend


def _numbered(frequent: DataFrame):
    """The sorted keys of frequent phrases, for all workers; a phrase's number is its place there.

    This takes 8 bytes a phrase. Each occurs ``least`` times, so there are far fewer of them than words in the corpus.
    """
    keys = np.sort(frequent.select("phrase").toArrow()["phrase"].to_numpy())
    return frequent.sparkSession.sparkContext.broadcast(keys)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, seed: int = 0) -> tuple:
    """Count all phrases of up to ``longest`` words: (words of each language, tables of frequent phrases by length).

    ``docs`` has the columns lang and text. The first table has the columns
    lang, phrase (its key), word and n; the others have phrase, first, last and n.
    """
    spark = docs.sparkSession
    words = docs.mapInArrow(_count_words(seed), "lang string, word binary, phrase long, n long")
    word = F.struct("lang", "word")
    counts = stored(words.groupBy("phrase").agg(F.min(word).alias("w"), F.max(word).alias("other"), F.sum("n").alias("n")),
                    "word-counts")
    totals = counts.groupBy("w.lang").agg(F.sum("n").alias("total"))
    frequent = stored(counts.where(F.col("n") >= least), "phrases")
    if frequent.where((F.col("w") != F.col("other"))).limit(1).count():
        raise PhraseKeyClash
    tables = [frequent.select("w.lang", "phrase", "w.word", "n")]
    parts = _numbered(frequent)
    occurrences = docs.mapInArrow(_find_words(seed, parts), _RELATION)
    for length in range(2, longest + 1):
        occurrences = stored(occurrences, "occurrences", GROUP_BYTES)
        counts = occurrences.mapInArrow(_count_longer(len(parts.value)), "phrase long, n long").groupBy("phrase").agg(
            F.sum("n").alias("n"))
        tables.append(stored(counts.where(F.col("n") >= least).mapInArrow(
            _add_parts(parts), "phrase long, first long, last long, n long"), "phrases"))
        if length < longest:
            longer = _numbered(tables[-1])
            occurrences = occurrences.mapInArrow(_extend(len(parts.value), longer), _RELATION)
            parts = longer
    return totals, tables


def _score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weakest cut of each phrase, in whole numbers of any size: score, l and r."""
    for batch in batches:
        cuts = [min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(zip(heads, tails)))
                for a, n, heads, tails in zip(batch["a"].tolist(), batch["n"].tolist(), batch["heads"], batch["tails"])]
        found = pd.DataFrame(cuts, columns=["score", "k", "l", "r"], dtype=object)
        yield batch[["lang", "phrase", "a", "n"]].assign(**{name: found[name].to_numpy(np.int64) for name in ("l", "r", "score")})


def _ranked(totals: DataFrame, tables: list[DataFrame], listed: int) -> DataFrame:
    """Spell the phrases out, score those that no longer phrase makes redundant, and list the best."""
    none = F.expr("cast(array() as array<long>)")
    shorter = tables[0].select("phrase", "lang", F.col("word").alias("text"), F.col("word").alias("tail"), "n",
                               none.alias("heads"), none.alias("tails"))
    spelt = []
    for counts in tables[1:]:
        first = shorter.select(F.col("phrase").alias("first"), "lang", F.col("text"), F.col("n").alias("n_first"), "heads")
        last = shorter.select(F.col("phrase").alias("last"), "tail", F.col("n").alias("n_last"), "tails")
        shorter = stored(counts.join(first, "first").join(last, "last").select(
            "phrase", "first", "last", "lang", F.concat("text", F.lit(b" "), "tail").alias("text"), "tail", "n",
            F.array_append("heads", F.col("n_first")).alias("heads"),
            F.array_prepend("tails", F.col("n_last")).alias("tails")), "phrases")
        spelt.append(shorter)
    # A part is redundant if the longer phrase is as frequent; what lies deeper inside is a part of such a part.
    candidates = []
    for phrases, longer in zip(spelt, [*spelt[1:], None]):
        if longer is not None:
            parts = longer.select(F.explode(F.array("first", "last")).alias("phrase"), F.col("n").alias("n_longer"))
            whole = parts.groupBy("phrase").agg(F.max("n_longer").alias("n_longer"))
            phrases = phrases.join(whole, "phrase", "left").where("n_longer is null or n_longer < n")
        candidates.append(phrases.select("lang", F.col("text").cast("string").alias("phrase"), F.col("n").alias("a"),
                                         "heads", "tails"))
    scored = (reduce(DataFrame.union, candidates).join(totals.withColumnRenamed("total", "n"), "lang")
              .mapInPandas(_score, "lang string, phrase string, a long, n long, l long, r long, score long"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, listed: int = LISTED,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The strongest phrases of two to ``longest`` words in each language.

    A phrase must occur ``least`` times within pieces of text, which end at
    punctuation and line breaks. Its score tells how much more often it occurs
    than its parts would meet by chance, at its weakest cut: 1000 * a * n /
    (l * r), rounded down, where a, l and r count the phrase and the parts, and
    n all words of the language. Phrases that only occur inside one longer phrase
    are left out. Returns lang, rank, phrase, a, l, r, n and score, at most
    ``listed`` rows a language; ties go to the more frequent phrase, then by bytes.

    Null languages count as ``und``, null texts as empty; repeated rows count
    each time. Without frequent phrases there are no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    seed = 0
    while True:
        try:
            return _ranked(*frequent_phrases(texts, longest, least, seed), listed)
        except PhraseKeyClash:
            seed += 1


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return mine_phrases(table(prepare_corpus(spark), data_dir, "documents"))
