"""Exact deduplication by a stream that keeps one state row per distinct text.

Every text is reduced to a digest once. A streaming aggregate then keeps, per
digest and without expiry, the row that stays (its id and the file holding its
content) and the number of rows seen. That state lives in RocksDB on the
executors' disks with snapshots in the checkpoint folder, so it may outgrow
memory, and documents that arrive later are matched against all earlier ones.
A digest seen twice is a hit; the full texts behind hits are compared before
any row is dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.functions.joins import join_small
from velodata.llm.tables import prepare_corpus, stored, table
from velodata.session import work_area

# Characters that do not count when texts are compared: blank, tab, line feed, vertical tab, form feed, return.
_IGNORED = r"[\x20\x09-\x0D]+"

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Stores close after each batch, so that partitions hold no files or memory between batches.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.maxMemoryUsageMB": "256",
    f"{_ROCKSDB}.writeBufferSizeMB": "4",
}


@contextmanager
def _disk_backed_state(spark: SparkSession):
    """Keep streaming state in RocksDB for the queries started inside."""
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def normalised(text: Column) -> Column:
    """The characters that count when texts are compared; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _IGNORED, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256, place: Column | None = None) -> DataFrame:
    """One thin row per document: id, digest of the normalised text, length in code points, where it lies."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        digest(normalised(F.col(text_col))).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_points"),
        (F.lit("") if place is None else place).alias("located_in"))


def update_keys(prints: DataFrame, groups_dir: str, checkpoint_dir: str) -> None:
    """Run the keyed state over all fingerprints that have landed since the last call.

    ``prints`` is a streaming DataFrame of :func:`fingerprints`. Each
    micro-batch writes the groups it changed to ``<groups_dir>/batch=<id>``; a
    batch that is replayed after a failure overwrites its own folder.
    Calling again with the same folders continues from the stored state.
    """
    groups = prints.groupBy("digest").agg(
        F.max(F.struct("n_points", (-F.col("doc_id")).alias("minus_id"), "located_in")).alias("best"),
        F.count(F.lit(1)).alias("group_size"))
    with _disk_backed_state(prints.sparkSession):
        query = (groups.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(lambda batch, i: batch.write.mode("overwrite").parquet(f"{groups_dir}/batch={i}"))
                 .start())
        query.awaitTermination()


def known_groups(spark: SparkSession, groups_dir: str) -> DataFrame:
    """The latest state of every digest: digest, keep_id, located_in, group_size."""
    changes = spark.read.parquet(groups_dir)
    # Both the best row and the count only ever grow, so the largest is the latest.
    latest = changes.groupBy("digest").agg(F.max("best").alias("best"), F.max("group_size").alias("group_size"))
    return latest.select("digest", (-F.col("best.minus_id")).alias("keep_id"), "best.located_in", "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256, place: Column | None = None) -> DataFrame:
    """Group documents whose normalised texts are identical and choose the one that stays.

    Of equal texts the longest original stays, then the smallest id. Returns
    one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    Null texts count as empty, and empty texts equal each other. Rows that
    repeat an id are copies of each other if their texts are equal, and then all
    of them carry the id that stays. An empty table gives an empty result.
    ``place`` tells where a document's content lies, such as the name of its
    file; the state keeps it for the document that stays.
    """
    spark = docs.sparkSession
    run = work_area(spark, "exact-dedup")
    fingerprints(docs, id_col, text_col, digest, place).write.parquet(f"{run}/prints")
    prints = spark.read.parquet(f"{run}/prints")
    if prints.isEmpty():
        return _labelled(prints.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(0).cast("long")}))
    update_keys(spark.readStream.schema(prints.schema).parquet(f"{run}/prints"), f"{run}/groups", f"{run}/state")
    groups = stored(known_groups(spark, f"{run}/groups"), "exact-groups")

    # Full texts behind every hit. Copies collapse before the shuffle, so a huge group costs one row per task.
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content"),
                        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_points"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    hits = join_small(texts, groups.filter("group_size > 1").select("digest"), "digest", "left_semi")
    contents = hits.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n"))
    mixed = stored(contents.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest"),
                   "exact-mixed")
    labelled = _labelled(prints.join(groups.drop("located_in"), "digest"))
    if mixed.isEmpty():
        return labelled
    # Different texts behind one digest: these rows are grouped by their texts instead.
    apart = texts.join(mixed, "digest", "left_semi")
    exact = apart.groupBy("content").agg(
        F.min_by("doc_id", F.struct(-F.col("n_points"), F.col("doc_id"))).alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"))
    return (labelled.join(mixed, labelled["text_sha256"] == mixed["digest"], "left_anti")
            .unionByName(_labelled(apart.join(exact, "content"))))


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                       F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents: which row of each group stays."""
    return exact_duplicates(table(prepare_corpus(spark), data_dir, "documents"), place=F.input_file_name())
