"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

The rows of a group are the leaves of a tree in which every run of FANOUT nodes
has one parent; the groups' roots are the leaves of one more such tree. A tree is
cut into aligned subtrees of equal height. A *builder* takes the leaves of one
and appends its nodes to a log as they are completed, children before parents.
The builders' last nodes are the leaves of the next tier, until one node is left.

The log needs no index. How many nodes are complete before a given one follows
from the sizes of the subtrees, so the siblings that make up a proof are read
from their positions. Every builder holds FANOUT ** HEIGHT leaves at most,
however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.operators.ranking import numbered

FANOUT = 8
#: Levels of nodes that one builder adds above its leaves.
HEIGHT = 4
SUBTREE = FANOUT**HEIGHT
_DIGEST_BYTES = 32

_PATH = "tree string, at long, left array<string>, right array<string>, subroot string, root string"
_PROOF = "tree string, id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """The sha256 of a row's values, each as ``-`` if null, else as its length in bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def level_sizes(leaves: int, full: bool) -> list[int]:
    """Nodes on each level of a subtree. One that is ``full`` height has HEIGHT levels above its leaves,
    another ends at its first single node."""
    sizes = [leaves]
    while len(sizes) <= HEIGHT if full else sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FANOUT))
    return sizes


def positions(level: int, sizes: list[int]) -> np.ndarray:
    """Where the nodes of ``level`` stand in a subtree's log.

    Before a node come all nodes below the end of its own subtree, and the
    higher ones that were completed earlier.
    """
    at = np.arange(sizes[level])
    below = [np.minimum(sizes[j], (at + 1) * FANOUT ** (level - j)) for j in range(level + 1)]
    above = [at // FANOUT ** (j - level) for j in range(level + 1, len(sizes))]
    return np.sum(below + above, axis=0) - 1


def completion_log(leaves: list[str], full: bool) -> list[str]:
    """All nodes of a subtree in the order in which they are completed."""
    height = len(level_sizes(len(leaves), full)) - 1
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        complete(_parent(children), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def _levels(log: bytes, leaves: int, full: bool) -> list[list[str]]:
    """The nodes of each level, read from their positions in the log."""
    text = log.hex()
    width = 2 * _DIGEST_BYTES
    sizes = level_sizes(leaves, full)
    return [[text[p * width : (p + 1) * width] for p in positions(level, sizes).tolist()] for level in range(len(sizes))]


def _is_full(block: int, leaves: int) -> bool:
    """Whether a tree has more leaves than this subtree's, so that it must reach its full height."""
    return block > 0 or leaves == SUBTREE


def _build(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    leaves = nodes.sort_values("at")["digest"].tolist()
    log = completion_log(leaves, _is_full(key[1], len(leaves)))
    return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "log": [bytes.fromhex("".join(log))]})


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a leaf's ancestors within their runs, from the leaf upwards."""
    left, right = [], []
    for nodes in levels[:-1]:
        run = at - at % FANOUT
        left.append("".join(nodes[run:at]))
        right.append("".join(nodes[at + 1 : run + FANOUT]))
        at //= FANOUT
    return left, right


def _paths(key: tuple, nodes: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
    """The path from each leaf of a subtree up to the root of everything."""
    end = segment.iloc[0]
    levels = _levels(end["log"], len(nodes), _is_full(key[1], len(nodes)))
    rows = []
    for at in nodes["at"].tolist():
        left, right = _siblings(levels, at % SUBTREE)
        rows.append((key[0], at, left + list(end["left"]), right + list(end["right"]), end["subroot"], end["root"]))
    return pd.DataFrame(rows, columns=["tree", "at", "left", "right", "subroot", "root"])


def _prove(key: tuple, nodes: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
    """The proof of each leaf of a subtree, and the root that its claimed digest leads to."""
    end = segment.iloc[0]
    levels = _levels(end["log"], len(nodes), _is_full(key[1], len(nodes)))
    rows = []
    for at, row_id, leaf, claimed in zip(nodes["at"].tolist(), nodes["id"], nodes["digest"], nodes["claimed"]):
        left, right = _siblings(levels, at % SUBTREE)
        left, right = left + list(end["left"]), right + list(end["right"])
        node = claimed
        for before, after in zip(left, right):
            node = _parent([before, node, after])
        proof = _parent([part for pair in zip(left, right) for part in pair])
        rows.append((key[0], row_id, leaf, end["subroot"], end["root"], proof, node))
    return pd.DataFrame(rows, columns=["tree", "id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _block() -> Column:
    return F.floor(F.col("at") / SUBTREE).alias("block")


def _last_node(log: str) -> Column:
    return F.lower(F.hex(F.substring(log, -_DIGEST_BYTES, _DIGEST_BYTES)))


def append_log(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Build the trees over ``nodes``: ``tree``, ``at`` (0, 1, ... in each tree) and ``digest``.

    Returns the tiers, each as its leaves and its log (``tree, block, log``, one
    row for each subtree), and the root of every tree.
    """
    tiers = []
    while True:
        log = nodes.select("tree", "at", "digest").groupBy("tree", _block()).applyInPandas(_build, "tree string, block long, log binary").checkpoint()
        tiers.append((nodes, log))
        roots = log.select("tree", F.col("block").alias("at"), _last_node("log").alias("digest"))
        if log.where("block > 0").isEmpty():
            return tiers, roots
        nodes = roots


def _down(tier: tuple[DataFrame, DataFrame], ends: DataFrame, step, schema: str) -> DataFrame:
    """Carry the paths of a tier's subtrees on to their leaves."""
    nodes, log = tier
    ended = log.join(ends.withColumnRenamed("at", "block"), ["tree", "block"])
    return nodes.groupBy("tree", _block()).cogroup(ended.groupBy("tree", "block")).applyInPandas(step, schema)


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check every claimed digest against its root.

    ``leaves`` has ``tree`` (the group, null being one), ``id`` (a long, the
    order within the group), ``digest`` and ``claimed``, a digest to verify in
    its place. Returns for each row ``tree``, ``id``, ``leaf``, the group's
    ``subroot``, the ``root`` of all groups in binary order, null first,
    ``proof_sha256`` (the digest of the row's siblings from bottom to top, each
    level left to right), ``folded_root``, what the claimed digest and the siblings
    lead to, and ``verified``, whether that is the root.

    Rows with a null id come first; rows that share an id follow each other by digest.
    An empty table gives no rows.
    """
    # Null and text groups become different names that sort alike.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "id", "digest", "claimed").checkpoint()
    ordered = numbered(named, ["id", "digest"], group=["tree"], name="n").select(
        "tree", F.col("id").cast("string").alias("id"), "digest", "claimed", (F.col("n") - 1).alias("at")).checkpoint()
    tiers, subroots = append_log(ordered)
    groups = numbered(subroots.select(F.col("tree").alias("name"), "digest"), ["name"], name="n").select(
        "name", F.lit("").alias("tree"), (F.col("n") - 1).alias("at"), "digest").checkpoint()
    top, root = append_log(groups)
    none = F.array().cast("array<string>")
    ends = root.select("tree", "at", none.alias("left"), none.alias("right"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for tier in reversed(top):
        ends = _down((tier[0].select("tree", "at"), tier[1]), ends, _paths, _PATH)
    ends = ends.drop("tree", "subroot").join(groups.drop("tree"), "at").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "left", "right", F.col("digest").alias("subroot"), "root").checkpoint()
    for tier in reversed(tiers[1:]):
        ends = _down((tier[0].select("tree", "at"), tier[1]), ends, _paths, _PATH)
    proofs = _down(tiers[0], ends, _prove, _PROOF)
    return proofs.withColumn("id", F.col("id").cast("long")).withColumn("tree", F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
