"""A quality classifier learnt without labels, from heuristics that overlap.

Several heuristics vote on each document: junk, fine, or no opinion. Which of
them to trust is not known, so expectation-maximisation estimates for every
heuristic how often it votes what on junk and on fine documents, together with
the share of junk. The resulting probabilities label a sample, on which a
linear scorer over hashed word endings is trained. The scorer judges every
document, also those on which no heuristic had an opinion.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.llm.tables import prepare_corpus, stored, table

#: Documents that the scorer is trained on, at most.
SAMPLE = 6000
#: Weights of the scorer.
HASHED = 1 << 13
#: Words from which on a text counts in full.
SHORT = 20
#: Documents whose score is at least this are rejected.
REJECT = 0.5

JUNK, FINE, SILENT = "1", "0", "-"
#: Each heuristic measures a share that grows with junk: from where on it votes junk, and up to where fine.
#: They overlap: most kinds of junk show in several of them.
HEURISTICS = {
    "marked": (0.20, 0.06),  # words in capitals, of signs, ending in two signs, or repeating the one before
    "uncommon": (0.90, 0.80),  # all but short words in small letters, of which running text has many
    "echo": (0.25, 0.08),  # words equal to the one before
    "monotonous": (0.80, 0.65),  # words that occurred before
    "unbroken": (0.75, 0.40),  # words with a sign at the end
}


class Words(NamedTuple):
    """What the heuristics and the scorer see of a text."""

    n: int
    shares: tuple[float, ...]
    endings: Counter


def look_at(text: str) -> Words:
    """The heuristics' shares, and counts of the last two characters of all words."""
    words = text.split()
    n = len(words)
    if not n:
        return Words(0, (0.0,) * len(HEURISTICS), Counter())
    endings = Counter([word[-2:] for word in words])
    signed = sum(c for end, c in endings.items() if not end[-1].isalnum())
    marks = sum(c for end, c in endings.items() if not any(map(str.isalnum, end)))
    capitals = sum(c for start, c in Counter([word[:2] for word in words]).items() if len(start) == 2 and start.isupper())
    common = sum(map(str.islower, filter(str.isalpha, [word for word in words if len(word) <= 3])))
    echo = sum(map(str.__eq__, words, words[1:]))
    repeated = n - len(set(words))
    endings["<capitals>"], endings["<echo>"], endings["<common>"] = capitals, echo, common
    return Words(n, (max(marks, capitals, echo) / n, 1 - common / n, echo / n, repeated / n, signed / n), endings)


def votes(seen: Words) -> str:
    """One character per heuristic. A text of fewer than five words gets no votes."""
    if seen.n < 5:
        return SILENT * len(HEURISTICS)
    return "".join(JUNK if share >= junk else FINE if share <= fine else SILENT
                   for share, (junk, fine) in zip(seen.shares, HEURISTICS.values()))


def estimate_posteriors(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of junk for each pattern of votes, given how many documents show it.

    Starts from the majority of the votes, then alternates between estimating
    the heuristics' accuracies from the probabilities and the reverse.
    """
    if not patterns:
        return {}
    kinds = JUNK + FINE + SILENT
    codes = np.array([[kinds.index(vote) for vote in pattern] for pattern in patterns])
    counts = np.array([*patterns.values()], float)
    junk, fine = (codes == 0).sum(axis=1), (codes == 1).sum(axis=1)
    p = (junk + 0.2) / (junk + fine + 1)
    for _ in range(rounds):
        logs = []
        for share in (p, 1 - p):
            weight = counts * share
            log = np.full(len(counts), np.log(weight.sum() + 1))
            for heuristic in codes.T:
                seen = np.bincount(heuristic, weight, len(kinds)) + 0.1
                log += np.log(seen / seen.sum())[heuristic]
            logs.append(log)
        p = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(patterns, p.tolist()))


def features(seen: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the hashed features: square roots of the endings' shares.

    Few words are weak evidence, so short texts count as ones of SHORT words.
    """
    places = np.fromiter((zlib.crc32(end.encode()) % HASHED for end in seen.endings), np.int64, len(seen.endings))
    values = np.sqrt(np.fromiter(seen.endings.values(), float, len(seen.endings)) / max(seen.n, SHORT))
    return places, values


def train(sample: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, passes: int = 200,
          decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one the constant; zeros without rows."""
    weights = np.zeros(HASHED + 1)
    if not sample:
        return weights
    rows = np.repeat(np.arange(len(sample)), [len(places) for places, _ in sample])
    places = np.concatenate([places for places, _ in sample])
    values = np.concatenate([values for _, values in sample])
    squares = np.full(HASHED + 1, 1e-8)
    for _ in range(passes):
        score = np.bincount(rows, values * weights[places], len(sample)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - target
        slope = np.append(np.bincount(places, values * error[rows], HASHED), error.sum()) / len(sample)
        slope[:-1] += decay * weights[:-1]
        squares += slope ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": [votes(look_at(text)) for text in batch["text"]]})


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = [features(look_at(text)) for text in batch["text"]]
        yield pd.DataFrame({"votes": batch["votes"], "places": [p for p, _ in seen], "values": [v for _, v in seen]})


def fit(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights of the scorer for a corpus with the columns doc_id and text.

    The votes of all documents are counted; of the documents, ``sample`` at
    most, chosen by a hash of their ids, train the scorer.
    """
    voted = stored(docs.mapInPandas(_votes, "doc_id long, votes string"), "quality-votes")
    # At most three to the power of the number of heuristics rows.
    patterns = {row["votes"]: row["n"] for row in voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    posteriors = estimate_posteriors(patterns)
    voted = voted.where(F.col("votes") != SILENT * len(HEURISTICS))
    chosen = stored(voted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "quality-sample")
    rows = (docs.join(F.broadcast(chosen), "doc_id").select("text", "votes")
            .mapInPandas(_sampled, "votes string, places array<long>, values array<double>").limit(sample).collect())
    return train([(np.array(row["places"], np.int64), np.array(row["values"], float)) for row in rows],
                 np.array([posteriors[row["votes"]] for row in rows]))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE,
                  reject: float = REJECT) -> DataFrame:
    """The probability that each document is junk, and whether it is kept.

    Returns doc_id, junk (0 to 1), votes (one character per heuristic: 1 junk,
    0 fine, - no opinion) and kept, one row per input row. Null texts count as
    empty; a text without words is junk.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    weights = docs.sparkSession.sparkContext.broadcast(fit(rows, sample))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                seen = look_at(text)
                places, values = features(seen)
                score = float(values @ weights.value[places] + weights.value[-1])
                out.append((doc_id, 1 / (1 + np.exp(-np.clip(score, -50, 50))) if seen.n else 1.0, votes(seen)))
            yield pd.DataFrame(out, columns=["doc_id", "junk", "votes"])

    return rows.mapInPandas(judge, "doc_id long, junk double, votes string").withColumn("kept", F.col("junk") < reject)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, by a scorer learnt from heuristics on the corpus itself."""
    return score_quality(table(prepare_corpus(spark), data_dir, "documents"))
