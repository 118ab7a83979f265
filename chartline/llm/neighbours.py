"""Approximate nearest neighbours by a robust-pruned directed graph for each shard of vectors.

Every vector is a node. Greedy searches over the graph built so far propose its neighbours;
relaxed distance pruning keeps edges that lead in different directions. Queries walk the graph
with a beam, and what they find is scored again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartline.llm.flat import groups
from chartline.llm.tables import saved
from chartline.sources.tables import read_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 256
DEGREE, BEAM, RELAXED = 24, 64, 1.2
#: Searches for results look wider than those that build the graph.
QUERY_BEAM = 192
_STARTS = 16


def _gaps(points: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``left`` to the nodes in the same row of ``right``."""
    between = points[right] - left[:, None, :]
    return np.einsum("ijk,ijk->ij", between, between)


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes each query meets, nearest first, and their squared distances.

    Each step follows the edges of the nearest node not yet followed, until the beam has none.
    """
    n, rows = len(points), np.arange(len(queries))
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    seen[:, starts] = True
    held = np.tile(starts, (len(queries), 1))
    gaps = _gaps(points, queries, held)
    done = np.zeros(held.shape, bool)
    while len(rows):
        step = np.where(done[rows], np.inf, gaps[rows])
        best = step.argmin(1)
        live = step[np.arange(len(rows)), best] < np.inf
        rows, best = rows[live], best[live]
        if not len(rows):
            break
        done[rows, best] = True
        more = edges[held[rows, best]]
        old = seen[rows[:, None], more]
        seen[rows[:, None], more] = True
        fresh = np.where(old, np.inf, _gaps(points, queries[rows], np.minimum(more, n - 1)))
        if held.shape[1] < beam:
            width = beam - held.shape[1]
            held = np.pad(held, ((0, 0), (0, width)))
            gaps = np.pad(gaps, ((0, 0), (0, width)), constant_values=np.inf)
            done = np.pad(done, ((0, 0), (0, width)), constant_values=True)
        every = np.concatenate([gaps[rows], fresh], 1)
        keep = np.argpartition(every, beam - 1, 1)[:, :beam]
        gaps[rows] = np.take_along_axis(every, keep, 1)
        held[rows] = np.take_along_axis(np.concatenate([held[rows], more], 1), keep, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], old], 1), keep, 1)
    order = np.argsort(gaps, 1)
    return np.take_along_axis(held, order, 1), np.take_along_axis(gaps, order, 1)


def pruned(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to ``DEGREE`` neighbours for each node out of those proposed (``len(points)``: none).

    The nearest is kept, and others go that are nearer to it, times ``relaxed``, than to the node.
    """
    n = len(points)
    proposed = np.sort(proposed, 1)
    free = (proposed < n) & (proposed != nodes[:, None])
    free[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
    safe = np.minimum(proposed, n - 1)
    gaps = np.where(free, _gaps(points, points[nodes], safe), np.inf)
    kept = np.full((len(nodes), DEGREE), n)
    rows = np.arange(len(nodes))
    for k in range(DEGREE):
        best = gaps.argmin(1)
        some = gaps[rows, best] < np.inf
        if not some.any():
            break
        chosen = safe[rows, best]
        kept[some, k] = chosen[some]
        close = relaxed**2 * _gaps(points, points[chosen], safe) <= gaps
        close[rows, best] = True
        gaps = np.where(close, np.inf, gaps)
    return kept


def _point_back(points: np.ndarray, edges: np.ndarray, back: np.ndarray, head: np.ndarray, relaxed: float) -> None:
    """Add an edge from each head back to its node; heads without room are pruned anew."""
    n, order = len(points), np.argsort(head, kind="stable")
    back, head = back[order], head[order]
    heads, first, count = np.unique(head, return_index=True, return_counts=True)
    owner = np.repeat(np.arange(len(heads)), count)
    place = np.arange(len(head)) - first[owner]
    held = np.sort(edges[heads], 1)
    used = (held < n).sum(1)
    fits = (used + count <= DEGREE)[owner]
    held[owner[fits], (used[owner] + place)[fits]] = back[fits]
    edges[heads] = held
    while not fits.all():
        back, owner, place = back[~fits], owner[~fits], place[~fits]
        full, row = np.unique(owner, return_inverse=True)
        more = np.full((len(full), DEGREE), n)
        fits = place < DEGREE
        more[row[fits], place[fits]] = back[fits]
        edges[heads[full]] = pruned(points, heads[full], np.concatenate([edges[heads[full]], more], 1), relaxed)
        place = place - DEGREE


def build_graph(points: np.ndarray, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The out-edges of every node (``len(points)``: none) and the nodes where searches start."""
    n, chance = len(points), np.random.default_rng(5)
    middle = ((points - points.mean(0)) ** 2).sum(1).argmin()
    starts = np.unique(np.r_[middle, chance.integers(0, n, _STARTS - 1)])
    edges = np.full((n + 1, DEGREE), n)
    edges[:n, : DEGREE // 2] = chance.integers(0, n, (n, DEGREE // 2))
    for relaxed in (1.0, RELAXED):
        order = chance.permutation(n)
        for low in range(0, n, batch):
            nodes = order[low : low + batch]
            found, gaps = beam_search(points, edges, starts, points[nodes])
            proposed = np.concatenate([np.where(gaps < np.inf, found, n), edges[nodes]], 1)
            edges[nodes] = pruned(points, nodes, proposed, relaxed)
            back, head = np.repeat(nodes, DEGREE), edges[nodes].ravel()
            new = (head < n) & (edges[head] != back[:, None]).all(1)
            _point_back(points, edges, back[new], head[new], relaxed)
    return edges, starts


def _distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Euclidean distances; those whose squares leave the range of numbers are found at unit size."""
    between = points / 2 - queries / 2
    with np.errstate(over="ignore", under="ignore"):
        plain = np.sqrt(((points - queries) ** 2).sum(2))
    largest = np.abs(between).max(2)
    extreme = (largest > 0) & ((largest > 1e150) | (largest < 1e-140))
    unit = np.where(extreme, largest, 1.0)
    return np.where(extreme, 2 * unit * np.sqrt(((between / unit[..., None]) ** 2).sum(2)), plain)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["size", "shard"]):
        size, shard = group.column("size")[0].as_py(), group.column("shard")[0].as_py()
        vectors = np.array(group.column("vector").combine_chunks().flatten()).reshape(-1, size)
        edges, starts = build_graph((vectors / np.abs(vectors).max()).astype(np.float32))
        columns = [[size], [shard], [vectors.astype(np.float64).tobytes()], [edges.astype(np.int32).tobytes()], [starts.astype(np.int32).tobytes()]]
        arrays = [pa.array(c) for c in columns] + [pa.array([group.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64())))]
        yield pa.RecordBatch.from_arrays(arrays, ["size", "shard", "vectors", "edges", "starts", "ids"])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
                edges = np.frombuffer(row["edges"], np.int32).reshape(-1, DEGREE)
                queries = np.array([q["vector"] for q in row["queries"]], np.float64)
                starts = np.frombuffer(row["starts"], np.int32)
                # At unit size no square is too large or small for the search.
                unit = max(np.abs(points).max(), np.abs(queries).max())
                found, gaps = beam_search((points / unit).astype(np.float32), edges, starts, (queries / unit).astype(np.float32), max(QUERY_BEAM, 4 * k))
                found = np.minimum(found, len(points) - 1)
                exact = _distances(points[found], queries[:, None, :])
                exact[gaps == np.inf] = np.inf
                rows = []
                for query, nodes, scores in zip(row["queries"], found, exact, strict=True):
                    best = np.argsort(scores, kind="stable")[: k + 1]
                    last = scores[best[-1]]
                    near = [(float(scores[i]), v) for i in np.flatnonzero(scores <= last) for v in row["ids"][nodes[i]] if scores[i] < np.inf]
                    rows += [(query["vec_id"], v, s) for s, v in sorted(x for x in near if x[1] != query["vec_id"])[:k]]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` nearest vectors of other ids: ``(query_id, rank, vec_id, score)``.

    Both tables have an integer ``vec_id`` and an ``embedding``. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id. With fewer than ``k`` candidates
    all are returned. The search is approximate: it may miss a neighbour, never misstate one.

    Equal vectors are one node that holds their ``k + 1`` smallest ids, which is all that a
    result can name. Rows without an id, and vectors that are null, empty, zero or hold a null
    or non-finite number, take no part. An id with several vectors counts with its nearest.
    Vectors are compared with those of their own length. Every shard holds all queries in
    blocks, and keeps ``k`` results of each.
    """
    def sound(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector").cast("long"))

    order = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = sound(vectors).withColumn("order", order).where(F.col("order") <= k + 1)
    nodes = saved(nodes.groupBy("size", "vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "neighbours")
    shards = nodes.groupBy("size").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    dealt = nodes.join(F.broadcast(shards), "size").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards")).drop("shards")
    dealt = dealt.repartition("size", "shard").sortWithinPartitions("size", "shard")
    schema = "size bigint, shard bigint, vectors binary, edges binary, starts binary, ids array<array<bigint>>"
    index = saved(dealt.mapInArrow(_index, schema), "neighbours")

    asked = sound(queries).distinct()
    total = asked.count()
    block = F.pmod(F.xxhash64("vec_id"), F.lit(total // QUERY_BLOCK + 1)).alias("block")
    blocks = asked.groupBy("size", block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    blocks = blocks.join(F.broadcast(shards), "size").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    found = index.join(blocks.drop("shards", "block"), ["size", "shard"]).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
