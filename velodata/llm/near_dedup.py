"""Near-duplicate documents by a set similarity join over chosen paths.

A document is the set of its word shingles. In a tree, a document takes the
path of its minwise shingles: at every node the path so far seeds a hash, and
the shingle with the smallest value names the branch. Two documents take the
same branch with a probability equal to their similarity, so similar documents
often end in the same node and others hardly ever. Independent trees make it
all but certain that similar documents meet in one of them.

All documents that meet in a node are first compared by sketches of one bit per
minwise hash. Those that pass form small groups, in which the full sets are
compared exhaustively. Nodes and groups too large for one task are compared in
blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.functions.joins import join_small
from velodata.llm.components import connected_components
from velodata.llm.tables import prepare_corpus, stored, table

#: Branches that a document takes in each tree.
DEPTH = 3
#: Share of the pairs at the threshold that may miss each other in all trees.
MISSED = 1e-5
#: Bits of a sketch.
SKETCH = 128
#: Share of the pairs at the threshold whose sketches may differ too much. All trees use the same sketches.
UNLIKE = 1e-6
#: Sketches of one node in a block.
BLOCK_SKETCHES = 2048
#: Shingles compared in one task at a time.
BLOCK_SHINGLES = 1_500_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_HALF = np.uint64(32)


def _seeds(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


_LETTER = _seeds(256, 1)
_SKETCHES = _seeds(SKETCH, 2)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _HALF)) * _MIX
    return (x ^ (x >> _HALF)) * _PRIME


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _PRIME)]))


def shingles(text: str, k: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of k words; A-Z count as small letters.

    Fewer than k words are one shingle, and no words none.
    """
    data = np.frombuffer(text.encode().lower(), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    words = _mixed(np.add.reduceat(_LETTER[data[inside]] * _powers(int(lengths.max()))[places], firsts))
    k = min(k, len(words))
    found = words[:len(words) - k + 1]
    for i in range(1, k):
        found = _mixed(found + np.uint64(i)) + words[i:len(words) - k + 1 + i]
    return np.unique(found)


def paths(tokens: np.ndarray, trees: int, depth: int = DEPTH) -> np.ndarray:
    """For each tree, a number for the node that the set ends in."""
    at = _seeds(trees, 3)
    for _ in range(depth):
        order = _mixed(tokens[None, :] ^ at[:, None])
        at = _mixed(at + tokens[order.argmin(axis=1)])
    return at


def sketch(tokens: np.ndarray) -> np.ndarray:
    """One bit of each of many minwise hashes, as two 64-bit integers."""
    low = (tokens[None, :] * _SKETCHES[:, None]).min(axis=1)
    return np.packbits((_mixed(low) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def trees_needed(threshold: float, depth: int = DEPTH, missed: float = MISSED) -> int:
    """Trees after which a pair at the threshold has missed each other with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - threshold ** depth))


def loosest(threshold: float, unlike: float = UNLIKE) -> int:
    """Bits in which two sketches may differ, so that a pair at the threshold differs in more with probability ``unlike``."""
    differs = (1 - threshold) / 2
    more, bits = 1.0, -1
    while more > unlike:
        bits += 1
        more -= math.comb(SKETCH, bits) * differs ** bits * (1 - differs) ** (SKETCH - bits)
    return bits


def sketch_links(bits: np.ndarray, ask: np.ndarray, loose: int) -> list[tuple[int, int]]:
    """Pairs of sketches at most ``loose`` bits apart that connect the marked ones to all they belong with.

    The others count as connected among themselves.
    """
    label, found = np.where(ask, np.arange(1, len(ask) + 1), 0), []
    for i in np.flatnonzero(ask):
        near = np.bitwise_count(bits ^ bits[i]).sum(axis=1) <= loose
        for j in np.flatnonzero(near & (label != label[i])):
            if label[i] != label[j]:
                found.append((int(i), int(j)))
                label[label == label[j]] = label[i]
    return found


def links(sets: list[np.ndarray], threshold: int, ask: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs with 100 * intersection >= threshold * union that connect all sets that such pairs connect.

    Sets are compared with all others through posting lists. Members of the
    largest cluster need no comparison among themselves, as they are connected.
    With ``ask``, exactly the marked sets are compared with all others.
    """
    n = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    owner = np.repeat(np.arange(n), sizes)
    tokens, number = np.unique(np.concatenate(sets), return_inverse=True)
    owners = owner[np.argsort(number, kind="stable")]
    count = np.bincount(number, minlength=len(tokens))
    first = np.cumsum(count) - count
    starts = np.cumsum(sizes) - sizes
    label, found = np.arange(n), []

    def compare(i: int) -> None:
        mine = number[starts[i]:starts[i] + sizes[i]]
        lengths = count[mine]
        at = np.repeat(first[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(owners[at], minlength=n)
        for j in np.flatnonzero(100 * both >= threshold * (sizes + sizes[i] - both)):
            if label[i] != label[j]:
                found.append((i, int(j)))
                label[label == label[j]] = label[i]

    if ask is not None:
        for i in np.flatnonzero(ask):
            compare(i)
        return found
    asked, alone = np.zeros(n, bool), np.ones(n, bool)
    for i in range(n):
        if alone[i]:
            compare(i)
            asked[i] = True
            alone &= label != label[i]
    largest = np.bincount(label).argmax()
    for i in range(n):
        if not asked[i] and label[i] != largest:
            compare(i)
    return found


def _sketches(k: int, trees: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = shingles(text, k)
                if len(tokens):
                    whole = int(_mixed(tokens).sum().view(np.int64)), int(np.bitwise_xor.reduce(tokens * _MIX).view(np.int64))
                    out.append((doc_id, len(tokens), *whole, *sketch(tokens).tolist(), paths(tokens, trees).view(np.int64)))
                else:
                    out.append((doc_id, 0, 0, 0, 0, 0, []))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "nodes"])

    return run


def _meeting_blocks(doc_id: Column, ask: Column, blocks: Column, asking: Column) -> Column:
    """Numbers of the blocks that a member goes to, so that every marked member meets all members in some block.

    All members are dealt into ``blocks`` parts and the marked ones also into
    ``asking`` parts. A block holds one part of each kind.
    """
    own, marked = F.pmod(F.xxhash64(doc_id), blocks), F.pmod(F.xxhash64(doc_id, F.lit(1)), asking)
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    present = F.transform(every(asking), lambda i: own * asking + i)
    return F.when(ask, F.array_union(present, F.transform(every(blocks), lambda i: i * asking + marked))).otherwise(present)


def _compare_sketches(loose: int):
    """Compare the sketches of each block; rows arrive sorted by tree, node and block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch.columns)))
        found = []
        for _, block in itertools.groupby(rows, key=lambda row: row[:3]):
            ids, ask, *bits = zip(*(row[3:] for row in block))
            found += [(ids[i], ids[j]) for i, j in sketch_links(np.array(bits, np.int64).view(np.uint64).T, np.array(ask), loose)]
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return run


def _met(sets: DataFrame, loose: int) -> DataFrame:
    """Links that connect all documents of a node whose sketches differ in ``loose`` bits or fewer.

    Most members are like the first document of their node. Only the others are
    compared with all members.
    """
    meeting = sets.select(F.posexplode("nodes").alias("tree", "node"), F.struct("first", "bits_a", "bits_b").alias("set"))
    hubs = meeting.groupBy("tree", "node").agg(F.min("set").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    differing = sum(F.bit_count(F.col(f"set.{c}").bitwiseXOR(F.col(f"hub.{c}"))) for c in ("bits_a", "bits_b"))
    members = stored(meeting.join(hubs, ["tree", "node"]).select(
        "tree", "node", "set.*", F.col("hub.first").alias("hub"), "n", (differing > loose).alias("ask")), "near-nodes")
    # With two members, the first document has been compared with all.
    open_ = members.where("ask and n > 2").groupBy("tree", "node").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SKETCHES).alias("asking"))
    blocks = _meeting_blocks(F.col("first"), F.col("ask"), F.ceil(F.col("n") / BLOCK_SKETCHES), F.col("asking"))
    others = (members.join(open_, ["tree", "node"])
              .select("tree", "node", F.explode(blocks).alias("block"), "first", "ask", "bits_a", "bits_b")
              .repartition("tree", "node", "block").sortWithinPartitions("tree", "node", "block")
              .mapInPandas(_compare_sketches(loose), "a long, b long"))
    return members.where("not ask and first != hub").select(F.col("first").alias("a"), F.col("hub").alias("b")).union(others)


def _confirm(k: int, threshold: int):
    """Compare the documents of each block; rows arrive sorted by block."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, block in itertools.groupby(rows, key=lambda row: (row.component, row.block)):
            yield [(row.doc_id, row.ask, shingles(row.text, k)) for row in block]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches):
            ids = [doc_id for doc_id, _, _ in block]
            ask = np.array([ask for _, ask, _ in block])
            pairs = links([tokens for _, _, tokens in block], threshold, ask if ask.any() else None)
            yield pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"]).astype("int64")

    return run


def near_duplicates(docs: DataFrame, k: int = 5, threshold: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Connect documents whose sets of k-word shingles have a similarity of ``threshold`` percent or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest id that can be reached over such links) and kept (whether the
    document is that one). Texts that are null or without words have no shingles
    and no links. Rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    trees = trees_needed(threshold / 100)
    sketches = stored(texts.mapInPandas(_sketches(k, trees), "doc_id long, n_shingles long, set_a long, set_b long, "
                                                             "bits_a long, bits_b long, nodes array<long>"), "sketches")
    # Equal sets are one from here on.
    sets = stored(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in ("n_shingles", "bits_a", "bits_b", "nodes")]), "sets")
    groups = stored(connected_components(_met(sets, loosest(threshold / 100))).join(sets.select(F.col("first").alias("node"), "n_shingles"), "node"),
                    "near-groups")
    confirmed = connected_components(_confirmed_links(texts, groups, k, threshold))
    classes = sets.select("set_a", "set_b", "first").join(
        confirmed.select(F.col("node").alias("first"), "component"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def _confirmed_links(texts: DataFrame, groups: DataFrame, k: int, threshold: int) -> DataFrame:
    """Links confirmed on full sets, enough to connect what belongs together in every group.

    A large group is dealt over blocks that all hold its first document. What
    is not connected to that one within its block is then dealt into blocks of
    its own, each of which meets every block of the group in a task of their own.
    """
    size = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = groups.join(size, "component").select(F.col("node").alias("doc_id"), "component", "n_shingles", "blocks")

    def compared(rows: DataFrame) -> DataFrame:
        whole = join_small(texts, rows, "doc_id")
        return (whole.repartition("component", "block").sortWithinPartitions("component", "block", F.desc("first"), "doc_id")
                .select("doc_id", "text", "component", "block", "ask").mapInPandas(_confirm(k, threshold), "a long, b long"))

    leading = F.col("doc_id") == F.col("component")
    blocks = F.when(leading, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    found = stored(compared(members.select("doc_id", "component", F.explode(blocks).alias("block"), leading.alias("first"),
                                           F.lit(False).alias("ask"))), "near-links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return found
    near = connected_components(found).select(F.col("node").alias("doc_id"), F.col("component").alias("reached"))
    large = stored(large.join(near, "doc_id", "left").withColumn(
        "ask", F.coalesce("reached", "doc_id") != F.col("component")), "near-strays")
    strays = large.where("ask").groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("asking"))
    meeting = _meeting_blocks(F.col("doc_id"), F.col("ask"), F.col("blocks"), F.col("asking"))
    return found.union(compared(large.join(strays, "component").select(
        "doc_id", "component", F.explode(meeting).alias("block"), F.lit(False).alias("first"), "ask")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: sets of three-word shingles with a similarity of 85 percent or more."""
    return near_duplicates(table(prepare_corpus(spark), data_dir, "documents"), k=3, threshold=85)
