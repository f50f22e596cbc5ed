"""Nearest neighbours by largest inner product, from one navigable small-world graph per shard.

Equal vectors are one node. The nodes are dealt by hash into shards, and each
shard is built by one task into a hierarchical graph: all nodes are linked on the
bottom layer, every DEGREE-th one of a layer also on the next. A search walks from
the few nodes at the top down to the bottom, always on to the nodes nearest to
the query. Each query visits every shard, and the shards' results are merged.

The task that builds a shard's graph also searches it. Its queries follow the nodes
as a stream, so that a task holds one graph and one batch of queries, however
many there are.

A graph consists of flat arrays. Its nodes are ordered so that a layer is the
first so many of them; a node's neighbours on a layer are one row of numbers. Both
building and searching advance many nodes at a time, one step each.

One more coordinate gives all vectors of a shard the same length. Then the vector
with the largest inner product is also the closest one, which a graph can find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketstar.session import shared_dir

#: Links that a new node makes; it may receive as many again.
DEGREE = 16
#: Nodes that a walk keeps in view while a graph is built, and while it is searched.
BUILD_WIDTH = 40
SEARCH_WIDTH = 128
#: Nodes kept in view on the upper layers.
UPPER_WIDTH = 8
#: Nodes inserted at once at most; those of a batch are compared with each other directly.
BATCH = 2048
#: Bytes that a step's arrays may take.
STEP_BYTES = 64_000_000
#: A shard has SHARD_SCALE times the square root of the number of nodes, within these bounds: more nodes
#: make both more and larger shards, which keeps the sum of all searches down.
SHARD_SCALE = 32
SHARD_ROWS = (2_000, 500_000)
#: Bytes that the vectors of a shard may take; long vectors make smaller shards.
SHARD_BYTES = 100_000_000


def layer_sizes(n: int) -> list[int]:
    """Nodes on each layer, bottom first."""
    sizes = [n]
    while sizes[-1] > DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    return sizes


def level_out(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate, which gives all the same length."""
    square = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(square.max(initial=0) - square, 0))
    longer = np.empty((len(vectors), vectors.shape[1] + 1), np.float32)
    longer[:, :-1], longer[:, -1] = vectors, rest
    return longer


def _score(vectors: np.ndarray, near: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Inner products of each target with the nodes of its row in ``near``; -inf where that is -1."""
    return np.where(near >= 0, np.matmul(vectors[near], targets[:, :, None])[:, :, 0], -np.inf)


def walk(vectors: np.ndarray, links: np.ndarray, targets: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes to each target that a walk over one layer finds, and their scores.

    All targets step at once: each opens the nearest node in view that it has not
    opened yet, until none is left. Missing nodes are -1 with a score of -inf.
    """
    seen = np.zeros((len(targets), len(links) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    near = np.full((len(targets), width), -1, np.int32)
    near[:, : start.shape[1]] = start
    score = _score(vectors, near, targets)
    closed = near < 0
    np.put_along_axis(seen, near, True, axis=1)
    active = np.arange(len(targets))
    while len(active):
        now, points, shut = near[active], score[active], closed[active]
        rows = np.arange(len(active))
        best = np.where(shut, -np.inf, points).argmax(axis=1)
        on = ~shut[rows, best]
        if not on.all():
            active, now, points, shut, best = active[on], now[on], points[on], shut[on], best[on]
            rows = rows[: len(active)]
        shut[rows, best] = True
        step = links[now[rows, best]]
        known = seen[active[:, None], step]
        seen[active[:, None], step] = True
        found = _score(vectors, np.where(known, -1, step), targets[active])
        now, points, shut = np.hstack([now, step]), np.hstack([points, found]), np.hstack([shut, known])
        top = np.argpartition(-points, width - 1, axis=1)[:, :width]
        near[active], score[active], closed[active] = (np.take_along_axis(x, top, axis=1) for x in (now, points, shut))
    return np.where(score > -np.inf, near, -1), score


def spread_out(vectors: np.ndarray, near: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Choose ``keep`` neighbours that lie in different directions; the nearest of the others fill up.

    A candidate is passed over at first if one already chosen is nearer to it than the node itself.
    """
    out = []
    per_row = 4 * near.shape[1] * (near.shape[1] + vectors.shape[1])
    for rows in np.array_split(np.arange(len(near)), max(1, -(-len(near) * per_row // STEP_BYTES))):
        order = np.argsort(-score[rows], axis=1)
        node, points = np.take_along_axis(near[rows], order, axis=1), np.take_along_axis(score[rows], order, axis=1)
        each = vectors[node]
        nearer = np.matmul(each, each.transpose(0, 2, 1)) > points[:, :, None]
        valid = points > -np.inf
        chosen = np.zeros(node.shape, bool)
        for i in range(node.shape[1]):
            chosen[:, i] = valid[:, i] & ~(nearer[:, i, :i] & chosen[:, :i]).any(axis=1)
        first = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :keep]
        out.append(np.where(np.take_along_axis(valid, first, axis=1), np.take_along_axis(node, first, axis=1), -1))
    return np.concatenate(out).astype(np.int32)


def _link_back(vectors: np.ndarray, links: np.ndarray, chosen: np.ndarray, done: int) -> None:
    """Link the chosen neighbours of nodes ``done``, ``done + 1``, ... to these nodes."""
    width = links.shape[1]
    target, origin = chosen.ravel(), np.repeat(np.arange(done, done + len(chosen), dtype=np.int32), chosen.shape[1])
    target, origin = target[target >= 0], origin[target >= 0]
    score = np.einsum("nd,nd->n", vectors[target], vectors[origin])
    order = np.lexsort((-score, target))
    target, origin = target[order], origin[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    row = np.repeat(np.arange(len(nodes)), count)
    incoming = np.full((len(nodes), width), -1, np.int32)
    incoming[row[place < width], place[place < width]] = origin[place < width]
    old = links[nodes]
    incoming[(incoming[:, :, None] == old[:, None, :]).any(axis=2)] = -1
    both = np.hstack([old, incoming])
    for rows in np.array_split(np.arange(len(nodes)), max(1, -(-both.size * 4 * vectors.shape[1] // STEP_BYTES))):
        links[nodes[rows]] = spread_out(vectors, both[rows], _score(vectors, both[rows], vectors[nodes[rows]]), width)


def _batches(count: int, nodes: int, width: int) -> list[np.ndarray]:
    """Targets dealt into batches whose arrays stay within STEP_BYTES."""
    return np.array_split(np.arange(count), max(1, -(-count * (nodes + 300 * width) // STEP_BYTES)))


def descend(vectors: np.ndarray, layers: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Where to start on the layer below ``layers``, which are given bottom first."""
    start = np.zeros((len(targets), 1), np.int32)
    for links in reversed(layers):
        start = walk(vectors, links, targets, start, UPPER_WIDTH)[0]
    return start


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """The links of every layer, bottom first. ``vectors`` are in random order and of equal length."""
    layers: list[np.ndarray] = []
    for level, n in reversed(list(enumerate(layer_sizes(len(vectors))))):
        links = np.full((n, DEGREE if level else 2 * DEGREE), -1, np.int32)
        above = len(layers[0]) if layers else 0
        done = 1
        while done < n:
            batch = vectors[done : min(n, 2 * done, done + BATCH)]
            within = batch @ batch.T
            np.fill_diagonal(within, -np.inf)
            side = np.argpartition(-within, min(BUILD_WIDTH, len(batch)) - 1, axis=1)[:, :BUILD_WIDTH]
            chosen = []
            for rows in _batches(len(batch), n, BUILD_WIDTH):
                # Until all nodes of the layer above are in, a walk starts at the first node.
                start = descend(vectors, layers, batch[rows]) if done >= above > 0 else np.zeros((len(rows), 1), np.int32)
                near, score = walk(vectors, links, batch[rows], start, BUILD_WIDTH)
                near = np.hstack([near, side[rows] + done])
                chosen.append(spread_out(vectors, near, np.hstack([score, np.take_along_axis(within[rows], side[rows], axis=1)]), DEGREE))
            chosen = np.concatenate(chosen)
            links[done : done + len(batch), : chosen.shape[1]] = chosen
            _link_back(vectors, links, chosen, done)
            done += len(batch)
        layers.insert(0, links)
    return layers


def search_layers(vectors: np.ndarray, layers: list[np.ndarray], targets: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """The nodes nearest to each target, up to ``width``, in no order; -1 where fewer were found."""
    found = [walk(vectors, layers[0], targets[rows], descend(vectors, layers[1:], targets[rows]), width)[0]
             for rows in _batches(len(targets), len(vectors), width)]
    return np.concatenate(found)


class Shard:
    """The graph of a shard. Node ``i`` stands for the ``count[i]`` rows whose ids start at ``start[i]``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, count: np.ndarray):
        # Nodes come ordered by id and are shuffled by a fixed seed: the same nodes always make the same graph.
        order = np.random.default_rng(0).permutation(len(vectors))
        self.vectors, self.ids, self.start, self.count = vectors[order], ids, (np.cumsum(count) - count)[order], count[order]
        self.level = level_out(self.vectors)
        self.layers = build_layers(self.level)

    def nearest(self, query_id: np.ndarray, targets: np.ndarray, k: int, width: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` best rows that a search finds for each query, without the query itself."""
        longer = np.column_stack([targets, np.zeros(len(targets))]).astype(np.float32)
        near = search_layers(self.level, self.layers, longer, max(width, k + 1))
        for rows in _batches(len(targets), 8 * targets.shape[1] * near.shape[1], 0):
            # The walk's candidates are scored again in double precision, summed in the same order everywhere.
            at, node = np.nonzero(near[rows] >= 0)
            node, query = near[rows][at, node], rows[at]
            score = (self.vectors[node].astype(np.float64) * targets[query].astype(np.float64)).sum(axis=1)
            order = np.lexsort((self.ids[self.start[node]], -score, query))
            query, node, score = _first(query[order], k + 1, node[order], score[order])
            count = self.count[node]
            each = _spans(self.start[node], count)
            query, found, score = np.repeat(query, count), self.ids[each], np.repeat(score, count)
            other = found != query_id[query]
            query, found, score = query[other], found[other], score[other]
            order = np.lexsort((found, -score, query))
            query, found, score = _first(query[order], k, found[order], score[order])
            yield pa.record_batch([query_id[query], found, score], ["query_id", "id", "score"])


def _spans(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places of all spans, one after another."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where a shard begins and where its queries do."""
    for batch in batches:
        kind = np.stack([batch["dims"].to_numpy(), batch["shard"].to_numpy(), batch["query_id"].is_valid().to_numpy(zero_copy_only=False)])
        cuts = np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def _search_shards(exact: type, k: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build and search the shards of a partition, in which each shard's nodes come first and its queries follow."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nodes, shard = None, [], None
        for rows in _runs(batches):
            key = rows["dims"][0].as_py(), rows["shard"][0].as_py()
            if key != at:
                at, nodes, shard = key, [], None
            vectors = rows["vector"].flatten().to_numpy().astype(exact).reshape(len(rows), -1)
            if rows["query_id"].null_count:
                nodes.append((vectors, rows["ids"].flatten().to_numpy(), rows["ids"].value_lengths().to_numpy().astype(np.int64)))
                continue
            if nodes:
                shard, nodes = Shard(*map(np.concatenate, zip(*nodes))), []
            if shard:  # few vectors of a length may leave a shard empty
                yield from shard.nearest(rows["query_id"].to_numpy(), vectors, k, width)

    return search


def _first(group: np.ndarray, k: int, *others: np.ndarray) -> list[np.ndarray]:
    """The first ``k`` rows of each group; groups follow each other."""
    start = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    kept = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group)))) < k
    return [group[kept], *(x[kept] for x in others)]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: null and zero vectors, those with a null or
    non-finite component and rows without an id are left out. Rows that share an id count once, with the
    smallest of their vectors."""
    vector = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(table[id_col].cast("long").alias("id"), table[vector_col].alias("vector"))
    valid = rows.where(F.col("id").isNotNull() & F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & F.exists(vector, lambda x: x != 0))
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _number_type(table: DataFrame, column: str) -> type:
    return np.float64 if isinstance(table.schema[column].dataType.elementType, DoubleType) else np.float32


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """The different vectors of ``id, vector``, each with its ``ids`` in order.

    Of equal vectors, the k + 1 smallest ids are kept, which is all that any query can return.
    """
    same = Window.partitionBy("vector").orderBy("id")
    few = vectors.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    return few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def shard_count(nodes: int, dims: int) -> int:
    """Shards for so many vectors, of up to ``dims`` components."""
    rows = min(max(int(SHARD_SCALE * nodes**0.5), SHARD_ROWS[0]), SHARD_ROWS[1], max(1, SHARD_BYTES // (8 * max(1, dims))))
    return max(1, -(-nodes // rows))


def nearest(table: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product with each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``id`` and
    ``score``, the exact inner product in double precision. A row is never its
    own neighbour; with fewer other rows, all of them are returned. ``width``
    trades time for recall. ``usable_vectors`` says which rows take no part.
    """
    shared_dir(table.sparkSession)
    nodes = distinct_vectors(usable_vectors(table, id_col, vector_col), k).checkpoint()
    size = nodes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    shards = shard_count(size["n"], size["dims"] or 0)
    asked = usable_vectors(table.where(queries), id_col, vector_col)
    # Vectors of different length are never compared and have shards of their own.
    dims, none = F.size("vector").alias("dims"), F.lit(None)
    held = nodes.select(dims, F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), none.cast("long").alias("query_id"), "vector", "ids")
    visits = asked.select(dims, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("id").alias("query_id"), "vector", none.cast("array<long>").alias("ids"))
    # With more ranges than shards, each shard has a task of its own.
    rows = held.unionByName(visits).repartitionByRange(2 * shards, "dims", "shard").sortWithinPartitions(
        "dims", "shard", F.col("query_id").isNotNull(), F.col("ids")[0])
    found = rows.mapInArrow(_search_shards(_number_type(nodes, "vector"), k, width), "query_id long, id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
