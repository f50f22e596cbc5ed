"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes. All blocks are sorted and
each distinct block gets an integer name; then adjacent names are paired and
the pairs are named in the same way, until every document is left with one
name. Two documents share that name exactly when their texts are identical:
equality is always decided on the blocks themselves, so hashes, which only
place a block in the sort order, cannot cause a collision.

The sort order ends in the document's number, so a block that a third of all
documents share is spread over many tasks. Each task names the runs it sees;
the few runs that cross from one task into the next are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.session import shared_dir

#: Bytes of a block. Longer blocks mean fewer rows and fewer rounds of pairing.
BLOCK_BYTES = 8192

_NAMED = "doc long, at long, n long, id long, digest string, name long, place long, edge binary"
_NAMED_ARROW = pa.schema([
    ("doc", pa.int64()), ("at", pa.int64()), ("n", pa.int64()), ("id", pa.int64()), ("digest", pa.string()),
    ("name", pa.int64()), ("place", pa.int64()), ("edge", pa.binary())])


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal keys of one sorted partition.

    After the rows come a few more that hold the contents and names of the
    first and the last place in the order, which neighbouring partitions may share.
    """
    name = (TaskContext.get().partitionId() << 33) - 1
    first = last = None
    edges: dict[bytes, int] = {}
    tail: dict[bytes, int] = {}
    previous = None
    for batch in batches:
        if not batch.num_rows:
            continue
        place, key = batch["place"].to_numpy(), batch["key"]
        new = np.concatenate(([True], place[1:] != place[:-1]))
        if previous is not None and place[0] == previous[0]:
            new[0] = key[0].as_py() != previous[1]
        for i in np.flatnonzero(~new):  # same place: equal unless their hashes collide
            if i and key[i] != key[i - 1]:
                new[i] = True
        names = name + np.cumsum(new)
        first = place[0] if first is None else first
        for i in np.flatnonzero(new & (place == first)):
            edges[key[int(i)].as_py()] = int(names[i])
        if place[-1] != last:
            tail, last = {}, place[-1]
        for i in np.flatnonzero(new & (place == last)):
            tail[key[int(i)].as_py()] = int(names[i])
        name, previous = int(names[-1]), (place[-1], key[len(key) - 1].as_py())
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [batch[c].cast(_NAMED_ARROW.field(c).type) for c in ("doc", "at", "n", "id", "digest")]
            + [pa.array(names, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], schema=_NAMED_ARROW)
    if first is not None:
        rows = [(first, k, v) for k, v in edges.items()] + [(last, k, v) for k, v in tail.items() if last != first]
        none = [pa.nulls(len(rows), f.type) for f in _NAMED_ARROW][:5]
        yield pa.RecordBatch.from_arrays(
            none + [pa.array([int(r[i]) for r in rows], pa.int64()) for i in (2, 0)]
            + [pa.array([r[1] for r in rows], pa.binary())], schema=_NAMED_ARROW)


def name_keys(rows: DataFrame) -> DataFrame:
    """Give equal ``key`` values one integer ``name``, and different ones different names.

    ``rows`` has ``doc, at, n, id, digest, key``; the result has ``name`` in place of ``key``.
    It is checkpointed, so later steps never sort the keys again.
    """
    placed = rows.withColumn("place", F.xxhash64("key"))
    runs = (placed.repartitionByRange("place", "doc", "at").sortWithinPartitions("place", "key")
            .mapInArrow(_name_runs, _NAMED).checkpoint())
    # One or two keys for each partition: small whatever the input, so it is sent to every task.
    crossing = (runs.where("edge is not null").groupBy("place", "edge")
                .agg(F.min("name").alias("one"), F.collect_set("name").alias("names")).where("size(names) > 1")
                .select("one", F.explode("names").alias("name")))
    return (runs.where("edge is null").drop("place", "edge").join(F.broadcast(crossing), "name", "left")
            .withColumn("name", F.coalesce("one", "name")).drop("one"))


def _pairs(named: DataFrame) -> DataFrame:
    """Adjacent names of each document side by side; the last of an odd number stays alone."""
    half = F.floor(F.col("at") / 2)
    side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
    return (named.groupBy("doc", half.alias("at"))
            .agg(F.max("n").alias("n"), F.max("id").alias("id"), F.max("digest").alias("digest"),
                 side(0).alias("left"), side(1).alias("right"))
            .select("doc", "at", F.ceil(F.col("n") / 2).alias("n"), "id", "digest",
                    F.concat_ws(",", "left", "right").cast("binary").alias("key")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical, byte for byte.

    One row per input row: ``doc_id``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` (true for one row of each group) and
    ``text_sha256``. A null text counts as empty, and all empty texts are equal.
    Rows with a repeated id stay separate rows, of which one is kept; null ids
    rank below all others. Other columns are not read. ``docs`` should be a
    stored table, as rows are numbered by their position in it.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    cut = docs.select(F.monotonically_increasing_id().alias("doc"), docs[id_col].cast("long").alias("id"),
                      F.sha2(text, 256).alias("digest"), text.cast("binary").alias("bytes"))
    n = F.greatest(F.lit(1), F.ceil(F.length("bytes") / block_bytes)).cast("int")
    block = lambda i: F.substring(F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes))
    blocks = (cut.withColumn("n", n)
              .select("doc", "n", "id", "digest", F.posexplode(F.transform(F.sequence(F.lit(0), F.col("n") - 1), block)).alias("at", "key"))
              .withColumn("digest", F.when(F.col("at") == 0, F.col("digest"))))
    level = name_keys(blocks)
    whole, rounds = [], 0
    longest = level.agg(F.max("n")).first()[0] or 1
    while True:
        whole.append(level.where("n = 1").withColumn("level", F.lit(rounds)))
        if longest <= 1:
            break
        level, longest, rounds = name_keys(_pairs(level.where("n > 1"))), -(-longest // 2), rounds + 1
    named = whole[0]
    for more in whole[1:]:
        named = named.unionByName(more)
    # Checkpointed so that the join deals both sides anew and can split a large group of copies.
    groups = (named.groupBy("level", "name").agg(F.max(F.struct("id", "doc")).alias("keep"), F.count("*").alias("size"))
              .where("size > 1").checkpoint())
    return (named.join(groups, ["level", "name"], "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("size").isNull() | (F.col("keep.doc") == F.col("doc"))).alias("kept"),
        F.col("digest").alias("text_sha256")))
