"""From raw documents to training sequences, in stages that each write their result.

Junk goes first, so that later stages see less of it; then exact copies, which
are cheap to find, and near copies, which are not. What is left has its secrets
masked and is packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.functions.joins import join_small
from velodata.llm.bpe import tokenizer_path
from velodata.llm.credentials import redact_secrets
from velodata.llm.exact_dedup import exact_duplicates
from velodata.llm.near_dedup import near_duplicates
from velodata.llm.packing import pack_documents
from velodata.llm.quality import score_quality
from velodata.llm.tables import prepare_corpus, stored, table


def _kept(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The rows that an operator keeps, with all their columns.

    Ids may repeat, so rows are numbered and judged by their numbers. The
    numbered rows are stored, since numbers given anew could differ.
    """
    number = "row"
    while number in docs.columns:
        number += "_"
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    dropped = stored(judge(numbered, id_col=number).where(~F.col("kept")).select(F.col("doc_id").alias(number)), "dropped")
    return join_small(numbered, dropped, number, "left_anti").select(*docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are junk. Each row is judged on its own, repeated rows
    alike; an empty table stays empty.
    """
    prepare_corpus(spark)
    return _kept(docs, score_quality)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group with the same text: the longest original, then the first row.

    Null and empty texts equal each other. Of repeated rows one stays, and rows
    that share an id but not their text all stay.
    """
    prepare_corpus(spark)
    return _kept(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group connected by sets of five-word shingles that are 80 percent alike: the first.

    Rows without words are like no other and stay.
    """
    prepare_corpus(spark)
    return _kept(docs, near_duplicates)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and their lengths brought up to date.

    A null text and its length stay null.
    """
    prepare_corpus(spark)
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, cut and packed into training sequences; null texts count as empty."""
    prepare_corpus(spark)
    return pack_documents(docs, tokenizer_path())


STAGES = [("quality", drop_junk), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("secrets", mask_secrets), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Each stage reads what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
