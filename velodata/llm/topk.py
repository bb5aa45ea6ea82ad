"""Exact nearest vectors by inner product, scored term at a time.

Vectors are sparse rows over terms, their dimensions. A block of vectors is
turned into posting lists: for each term the rows that hold it and their
weights. The terms of the queries scatter their weighted postings into a dense
score array, so every candidate is scored exactly. A set of queries of bounded size
goes to all executors at a time. Each block of candidates returns its best few
per query, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velodata.llm.tables import prepare_corpus, stored, table

#: Components become floor(SCALE * x).
SCALE = 64
#: Every row whose id is divisible by this is a query.
QUERY_EVERY = 20
CANDIDATE_BLOCK = 8192
#: Components of the queries sent to the executors at a time, in bytes.
QUERY_BYTES = 32 << 20
#: Scores are kept in two parts of which the lower has this many bits.
LOW_BITS = 63
LARGEST = 1 << 2 * LOW_BITS


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches put together, so that fewer blocks return their best."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CANDIDATE_BLOCK:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _blocks(ids: np.ndarray, vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same length as ids and a matrix of whole numbers, kept as floats, which hold them exactly."""
    for _, places in vectors.str.len().groupby(vectors.str.len().to_numpy()).indices.items():
        yield ids[places], np.stack(vectors.to_numpy()[places])


def _whole(block: np.ndarray, kind: type) -> np.ndarray:
    if kind is not object:
        return block.astype(kind)
    return np.array([int(x) for x in block.ravel()], object).reshape(block.shape)


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, candidates by queries, accumulated one term after the other."""
    largest = [int(np.abs(block).max(initial=0)) for block in (queries, vectors)]
    bound = largest[0] * largest[1] * max(1, vectors.shape[1])
    kind = np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object  # object: Python's own integers
    queries, vectors = (_whole(block, kind) for block in (queries, vectors))
    out = np.zeros((len(vectors), len(queries)), kind)
    for term in range(vectors.shape[1]):
        asking = np.flatnonzero(queries[:, term])
        postings = np.flatnonzero(vectors[:, term])
        if not len(asking) or not len(postings):
            continue
        weights, column = queries[:, term], vectors[:, term]
        if 2 * len(postings) > len(vectors):  # a dense list needs no scatter
            out += column[:, None] * weights[None, :]
        else:
            out[postings] += column[postings, None] * weights[None, :]
    return out


def best(ids: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(row) > k:
        least = np.partition(row, len(row) - k)[len(row) - k]
        above = np.flatnonzero(row > least)
        level = np.flatnonzero(row == least)
        fill = k - len(above)
        if len(level) > fill:
            level = level[np.argpartition(ids[level], fill - 1)[:fill]] if fill else level[:0]
        return np.concatenate([above, level])
    return np.arange(len(row))


def _search(asked, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(batches):
            for ids, vectors in _blocks(rows["id"].to_numpy(), rows["vector"]):
                for query_ids, queries in asked.value:
                    if queries.shape[1] == vectors.shape[1]:
                        yield from _matches(query_ids, queries, ids, vectors, k)

    return search


def _matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
             k: int) -> Iterator[pd.DataFrame]:
    """The best candidates of a block for each query; a slice of the queries at a time keeps the score array small."""
    for at in range(0, len(query_ids), 128):
        found = []
        for query, row in zip(query_ids[at:at + 128], np.ascontiguousarray(scores(queries[at:at + 128], vectors).T)):
            other = ids != query
            own_ids, row = (ids, row) if other.all() else (ids[other], row[other])
            top = best(own_ids, row, k)
            score = row[top]
            score = np.clip(score, -LARGEST, LARGEST - 1) if score.dtype == object else score.astype(np.int64)
            found.append(pd.DataFrame({"query_id": query, "vec_id": own_ids[top], "high": score >> LOW_BITS,
                                       "low": score & ((1 << LOW_BITS) - 1)}))
        yield pd.concat(found)


def top_matches(vectors: DataFrame, k: int = 20, query_every: int = QUERY_EVERY, id_col: str = "vec_id",
                vector_col: str = "embedding", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id, and a query with fewer candidates gets all of them. Vectors that are
    null or hold a null or non-finite component take no part, and vectors are
    compared only with those of the same length. A row is no candidate of a
    query with the same id. Components are quantised to floor(64 * x) and scores
    are exact. Ranks hold for scores of up to 126 bits, more than vectors with
    components below 2^50 can reach; a score that a long can't hold is null.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    # Doubles beyond 2^52 are whole; floor() would give a long, which holds less.
    scaled = lambda x: SCALE * x.cast("double")
    whole = F.transform(vector_col, lambda x: F.when(F.abs(scaled(x)) < 2.0 ** 52, F.floor(scaled(x)).cast("double"))
                        .otherwise(scaled(x)))
    rows = vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
    spark = rows.sparkSession
    rows = stored(rows.repartition(spark.sparkContext.defaultParallelism * 2), "vectors")
    asked = rows.where(F.col("id") % query_every == 0)
    size = asked.agg(F.sum(8 * F.size("vector") + 8)).first()[0] or 0
    parts = max(1, -(-size // query_bytes))
    found = []
    for part in range(parts):
        queries = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(parts)) == part).toPandas()
        blocks = list(_blocks(queries["id"].to_numpy(), queries["vector"])) if len(queries) else []
        matches = rows.mapInPandas(_search(spark.sparkContext.broadcast(blocks), k),
                                   "query_id long, vec_id long, high long, low long")
        found.append(_ranked(matches, k) if parts == 1 else stored(_ranked(matches, k), "matches"))
    return reduce(DataFrame.union, found)


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("high"), F.desc("low"), "vec_id")
    score = F.when(F.col("high") == 0, F.col("low")).when(F.col("high") == -1, F.col("low") + F.lit(-(1 << LOW_BITS)))
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", score.alias("score")))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    return top_matches(table(prepare_corpus(spark), data_dir, "embeddings"))
