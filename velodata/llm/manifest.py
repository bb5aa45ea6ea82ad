"""A Merkle manifest of a dataset: one digest for all of it, and for each row a proof that it belongs.

Rows are the leaves of one binary tree per group, and the groups' roots are the
leaves of a last tree. The digests move by time-forward processing: nodes are
visited in the order of their labels, level by level, and a node sends its digest
ahead to its parent through a priority queue ordered by label. A second sweep in
reverse order sends to each child what its parent's proof holds, headed by the
child's sibling, until the leaves have whole proofs.

A tree is cut into tiers of :data:`LEVELS` levels. Within a tier the subtrees
are independent tasks with a queue in memory; between tiers the messages lie in
tables, which Spark deals out and sorts by label. No task sees more than one
subtree.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.functions.joins import join_small
from velodata.functions.ordering import with_global_position
from velodata.llm.tables import prepare_corpus, stored, table

#: Levels of a subtree that one task handles: at most 4096 nodes come in.
LEVELS = 12

_NODE = "tree string, at long, digest string, height int"
#: Steps of a proof: where the sibling stands and its digest; a node without a sibling has an empty step.
LEFT, RIGHT = "<", ">"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all values, each with its length in bytes ahead of it, and ``-`` for null."""
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in (column.cast("string") for column in columns)]), 256)


def sweep_up(leaves: list[str], levels: int) -> list[tuple[int, int, list[str]]]:
    """Visit the nodes of a subtree in label order: (level, number, digests that arrived).

    Messages are (level, number, which child, digest). The last visited node is
    the subtree's root. A node with a single child has one digest.
    """
    queue = [(0, i, 0, leaf) for i, leaf in enumerate(leaves)]
    visited = []
    while queue:
        level, number, _, first = heappop(queue)
        arrived = [first]
        while queue and queue[0][:2] == (level, number):
            arrived.append(heappop(queue)[3])
        visited.append((level, number, arrived))
        if level < levels:
            heappush(queue, (level + 1, number // 2, number % 2, own_digest(level, arrived)))
    return visited


def own_digest(level: int, arrived: list[str]) -> str:
    return digest("".join(arrived)) if level else arrived[0]


def sweep_down(visited: list[tuple[int, int, list[str]]], proof: list[str]) -> list[list[str]]:
    """The proofs of a subtree's leaves, given that of its root: the same nodes in reverse order."""
    queue = [(-visited[-1][0], 0, proof)]
    proofs = []
    for level, number, arrived in reversed(visited):
        proof = heappop(queue)[2]
        if not level:
            proofs.append(proof)
            continue
        steps = [RIGHT + arrived[1], LEFT + arrived[0]] if len(arrived) == 2 else [""]
        for child, step in enumerate(steps):
            heappush(queue, (1 - level, -(2 * number + child), [step, *proof]))
    return proofs[::-1]


def _visited(nodes: pd.DataFrame, done: int, levels: int) -> list[tuple[int, int, list[str]]]:
    levels = min(levels, max(0, int(nodes["height"].iloc[0]) - done))
    return sweep_up(nodes["digest"].tolist(), levels)


def _height(n: Column) -> Column:
    """Levels above n leaves until a single node is left."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0).cast("int")


def _climb(done: int, levels: int):
    def climb(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        level, _, arrived = _visited(nodes.sort_values("at"), done, levels)[-1]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "digest": [own_digest(level, arrived)],
                             "height": [nodes["height"].iloc[0]]})

    return climb


def _descend(done: int, levels: int):
    def descend(nodes: pd.DataFrame, root: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        return nodes.assign(proof=sweep_down(_visited(nodes, done, levels), list(root["proof"].iloc[0])))

    return descend


def _raise(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes that enter each tier, the leaves first and the trees' roots last."""
    tiers = [nodes]
    highest = nodes.agg(F.max("height")).collect()[0][0] or 0
    for done in range(0, highest, levels):
        above = (tiers[-1].select("tree", "at", "digest", "height")
                 .groupBy("tree", F.shiftright("at", levels).alias("above")).applyInPandas(_climb(done, levels), _NODE))
        tiers.append(stored(above, "manifest-tier"))
    return tiers


def _lower(tiers: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The leaves with their proofs, given the proofs of the trees' roots: tree, at, proof."""
    for tier in range(len(tiers) - 2, -1, -1):
        nodes = tiers[tier]
        fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in nodes.schema)
        proofs = (nodes.groupBy("tree", F.shiftright("at", levels))
                  .cogroup(proofs.select("tree", "at", "proof").groupBy("tree", "at"))
                  .applyInPandas(_descend(tier * levels, levels), f"{fields}, proof array<string>"))
        if tier:
            proofs = stored(proofs, "manifest-proofs")
    return proofs if len(tiers) > 1 else join_small(tiers[0], proofs.select("tree", "proof"), "tree")


def merkle_proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the trees over ``leaves`` and prove each leaf.

    ``leaves`` has the columns id, lot (the group), leaf (a hexadecimal
    digest) and claim (another digest of the row, handed through, such as that
    of a received copy). Within a group, leaves ascend by id, and leaves with
    the same id by digest. Null groups form one of their own, which comes first.

    Returns id, leaf, claim, subroot (the group's root), root and proof: an
    array from the leaf upwards, each step the sibling's digest after ``<`` or
    ``>`` for its side, or empty where a node had no sibling. No leaves give no
    rows. A task handles subtrees of ``levels`` levels.
    """
    # The marks keep null before all texts in byte order.
    kept = stored(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col("lot").cast("string")), F.lit("-")).alias("tree"), "id",
        F.col("leaf").alias("digest"), "claim"), "manifest-leaves")
    placed = with_global_position(kept, ["tree", "id", "digest", "claim"])
    trees = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    # Pandas turns whole numbers with nulls among them into floats, so ids travel as text.
    nodes = join_small(placed, trees, "tree").select(
        "tree", (F.col("position") - F.col("first")).alias("at"), "digest", _height(F.col("n")).alias("height"),
        F.col("id").cast("string").alias("id"), "claim")
    tiers = _raise(stored(nodes, "manifest-tier"), levels)

    subroots = with_global_position(tiers[-1].select("tree", "digest"), ["tree"])
    top = _raise(stored(subroots.select(
        F.lit("").alias("tree"), (F.col("position") - 1).alias("at"), "digest",
        _height(F.lit(subroots.count())).alias("height"), F.col("tree").alias("name")), "manifest-tier"), levels)
    root = top[-1].first()
    nothing = F.expr("cast(array() as array<string>)")
    proved = stored(_lower(top, top[-1].select("tree", "at", nothing.alias("proof")), levels)
                    .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                            F.col("digest").alias("subroot")), "manifest-proofs")
    found = join_small(_lower(tiers, proved, levels), proved.select("tree", "subroot"), "tree")
    return found.select(F.col("id").cast(leaves.schema["id"].dataType).alias("id"), F.col("digest").alias("leaf"),
                        "claim", "subroot", F.lit(root and root["digest"]).alias("root"), "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(
        F.when(step.startswith(LEFT), F.concat(F.substring(step, 2, 64), below))
        .otherwise(F.concat(below, F.substring(step, 2, 64))), 256))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every seventh row or so has a wrong length.

    The copy differs in ``n_chars`` alone, where a checksum of the id is
    divisible by seven. The proofs must expose exactly these rows.
    """
    docs = table(prepare_corpus(spark), data_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    wrong = [F.col("n_chars") + 1 if i == 3 else field for i, field in enumerate(fields)]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = row_digest(*fields)
    proved = merkle_proofs(docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("lot"), leaf.alias("leaf"),
                                       F.when(tampered, row_digest(*wrong)).otherwise(leaf).alias("claim")))
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.col("claim"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
