"""Approximate nearest neighbours by largest inner product: NN-descent graphs and greedy search.

Vectors are dealt to shards of bounded size. Each shard starts from random neighbours;
in every round a Spark join brings each vector its neighbours' neighbours, and the
nearest of them stay, until hardly any list changes. A query walks each shard's graph
from spread entry points, always expanding the best vectors found so far, and the
shards' finds are merged. Equal vectors are one node of the graph and share its rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.common import cut

SHARD_VECTORS = 4096
QUERY_BLOCK = 512
NEIGHBOURS = 24
ENTRIES = 256
BEAM = 256
_EXPAND = 8


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``vector`` (packed doubles) and ``same`` (its digest) of the vectors that take part.

    Null and zero vectors and those with null or non-finite components take no part. A
    repeated ``key`` counts once.
    """

    def run(batches):
        for b in batches:
            ids, packed = [], []
            for i, v in zip(b.column("id").to_pylist(), b.column("vector").to_pylist()):
                if i is None or not v or None in v:
                    continue
                x = np.array(v, "<f8") + 0.0
                if np.isfinite(x).all() and x.any():
                    ids.append(i)
                    packed.append(x.tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array(packed, pa.binary()),
                    pa.array([xxhash.xxh3_128_digest(p) for p in packed], pa.binary()),
                ],
                names=["id", "vector", "same"],
            )

    chosen = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    return chosen.mapInArrow(run, "id bigint, vector binary, same binary").dropDuplicates(["id"])


def _matrix(table: pa.Table, kind: str = "f4") -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors."""
    ids = table.column("id").to_numpy()
    order = np.argsort(ids)
    rows = table.column("vector").to_pylist()
    return ids[order], np.array([np.frombuffer(rows[i], "<f8") for i in order.tolist()]).astype(kind)


def _nearest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-scores, kind="stable")[:k]


def build_graph(nodes: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = 8, least_change: float = 0.02) -> DataFrame:
    """``shard``, ``id``, ``near`` (ids, nearest first) and ``changed`` for ``nodes`` (``shard``, ``id``, ``vector``)."""

    def start(table: pa.Table) -> pa.Table:
        ids = np.sort(table.column("id").to_numpy())
        draw = np.random.default_rng(int(ids[0]) & 0xFFFFFFFF)
        near = ids[draw.integers(0, len(ids), (len(ids), neighbours))]
        return pa.table({"shard": table.column("shard"), "id": ids, "near": list(near), "changed": pa.array([neighbours] * len(ids), pa.int32())})

    def improve(candidates: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, x = _matrix(vectors)
        out = {"shard": [], "id": [], "near": [], "changed": []}
        shard = vectors.column("shard")[0].as_py() if vectors.num_rows else None
        lists = candidates.column("found")
        for node, near, found in zip(candidates.column("id").to_pylist(), candidates.column("near").to_pylist(), lists):
            both = np.unique(np.concatenate([near, found.values.to_numpy()]))
            both = both[both != node]
            at = np.searchsorted(ids, both)
            best = both[_nearest(x[at] @ x[np.searchsorted(ids, node)], neighbours)]
            out["shard"].append(shard)
            out["id"].append(node)
            out["near"].append(best)
            out["changed"].append(len(np.setdiff1d(best, near)))
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32()]
        return pa.Table.from_pydict(out, pa.schema(list(zip(out, kinds))))

    schema = "shard int, id bigint, near array<bigint>, changed int"
    graph = cut(nodes.select("shard", "id").groupBy("shard").applyInArrow(start, schema))
    for _ in range(rounds):
        links = graph.select("shard", "id", F.explode("near").alias("via"))
        both = links.unionByName(links.select("shard", F.col("via").alias("id"), F.col("id").alias("via"))).distinct()
        further = graph.select("shard", F.col("id").alias("via"), F.col("near").alias("next"))
        found = both.join(further, ["shard", "via"]).groupBy("shard", "id").agg(
            F.concat(F.collect_set("via"), F.flatten(F.collect_list("next"))).alias("found"))
        candidates = graph.select("shard", "id", "near").join(found, ["shard", "id"])
        graph = cut(
            candidates.groupBy("shard").cogroup(nodes.select("shard", "id", "vector").groupBy("shard"))
            .applyInArrow(improve, schema)
        )
        moved = graph.agg(F.sum("changed"), F.sum(F.size("near"))).first()
        if not moved[1] or moved[0] <= least_change * moved[1]:
            break
    return graph


def greedy_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """Row numbers of the best ``beam`` vectors found for each query, best first; -1 where fewer were found.

    ``links`` has each vector's neighbours, padded with its own number.
    """
    n, q = len(x), len(queries)
    entries = np.unique(np.linspace(0, n - 1, min(n, ENTRIES)).astype(int))
    seen = np.zeros((q, n), bool)
    seen[:, entries] = True
    scores = np.full((q, beam), -np.inf, np.float32)
    found = np.full((q, beam), -1)
    done = np.ones((q, beam), bool)
    fresh, fresh_scores = np.tile(entries, (q, 1)), queries @ x[entries].T
    row = np.arange(q)[:, None]
    while True:
        all_scores = np.concatenate([scores, fresh_scores], axis=1)
        order = np.argsort(-all_scores, axis=1)[:, :beam]
        scores = all_scores[row, order]
        found = np.concatenate([found, fresh], axis=1)[row, order]
        done = np.concatenate([done, fresh_scores == -np.inf], axis=1)[row, order]
        turn = np.argsort(done, axis=1, kind="stable")[:, :_EXPAND]
        open_ = ~done[row, turn]
        if not open_.any():
            return found
        done[row, turn] = True
        fresh = links[np.where(open_, found[row, turn], entries[0])].reshape(q, -1)
        fresh = np.sort(fresh, axis=1)
        new = ~seen[row, fresh]
        new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
        seen[row, fresh] = True
        fresh_scores = np.full(fresh.shape, -np.inf, np.float32)
        at = np.nonzero(new)
        fresh_scores[at] = np.einsum("ij,ij->i", queries[at[0]], x[fresh[at]])


def _symmetric(ids: np.ndarray, graph: pa.Table) -> np.ndarray:
    """Neighbours of each vector and the vectors that name it as theirs, the first 2 x ``NEIGHBOURS`` of them."""
    near = graph.column("near").combine_chunks()
    source = np.searchsorted(ids, np.repeat(graph.column("id").to_numpy(), near.value_lengths().to_numpy()))
    target = np.searchsorted(ids, near.flatten().to_numpy())
    a, b = np.r_[source, target], np.r_[target, source]
    back = np.r_[np.zeros(len(source), int), np.ones(len(source), int)]
    order = np.lexsort((back, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    kept = rank < 2 * NEIGHBOURS
    links = np.tile(np.arange(len(ids))[:, None], (1, 2 * NEIGHBOURS))
    links[a[kept], rank[kept]] = b[kept]
    return links


def nearest(vectors: DataFrame, every: int, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row whose ``key`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` in double precision, ties
    to the smaller ``key``. The query itself is left out; fewer than ``k`` others all come
    back. All vectors that take part must have one length.
    """
    usable = cut(usable_vectors(vectors, key, vector))
    first = cut(usable.groupBy("same").agg(F.min("id").alias("id")))
    shards = max(1, -(-first.count() // SHARD_VECTORS))
    nodes = cut(usable.join(first, ["same", "id"]).select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "vector"))
    graph = build_graph(nodes)

    asked = usable.where(F.col("id") % every == 0).select("id", "vector")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = asked.select(  # renamed, as both sides of the search below come from the same table
        F.col("id").alias("id"), F.col("vector").alias("vector"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        every_shard,
    )
    indexed = nodes.join(graph.select("shard", "id", "near"), ["shard", "id"]).select("shard", "id", "vector", "near", every_block)

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        out = {"query_id": np.zeros(0, np.int64), "first": np.zeros(0, np.int64), "score": np.zeros(0)}
        if queries.num_rows and index.num_rows:
            ids, x = _matrix(index, "f8")
            names, q = _matrix(queries, "f8")
            found = greedy_search(x.astype("f4"), _symmetric(ids, index), q.astype("f4"), BEAM)[:, : 2 * k + 2]
            at = np.nonzero(found >= 0)
            rows = found[at]
            scores = np.einsum("ij,ij->i", q[at[0]], x[rows])
            order = np.lexsort((ids[rows], -scores, at[0]))
            owner = at[0][order]
            best = order[np.arange(len(owner)) - np.searchsorted(owner, owner) <= k]
            out = {"query_id": names[at[0][best]], "first": ids[rows[best]], "score": scores[best]}
        return pa.table(out)

    hits = asked.groupBy("shard", "block").cogroup(indexed.groupBy("shard", "block")).applyInArrow(
        search, "query_id bigint, first bigint, score double")
    order = [F.col("score").desc(), "first"]
    # k + 1 nodes are enough, and so are k + 1 copies of each: only the query itself drops out.
    hits = hits.withColumn("n", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("n") <= k + 1)
    copies = (
        usable.withColumn("n", F.row_number().over(Window.partitionBy("same").orderBy("id"))).where(F.col("n") <= k + 1)
        .join(first.withColumnRenamed("id", "first"), "same").select("first", "id")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        hits.select("query_id", "first", "score").join(copies, "first").where("id <> query_id")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
