"""Approximate nearest neighbours by inner product over neighbour graphs.

Spark deals the vectors evenly to a fixed number of parts, whatever the size
of the table, and sends every query to each part. A part links its vectors in
a neighbour graph, over which the queries walk; then each query's nearest of
all parts are merged. So rows and shuffled bytes grow with the table alone.

NN-descent builds a graph: every vector starts with the nearest of its own
region, and in each round the members of every vector's list meet, unless they
met before, and keep whom they are near to. A query starts from the nearest of
some vectors and looks at the neighbours of the nearest it knows until none is
left that it hasn't looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Neighbours that each vector keeps.
DEGREE = 24
#: Parts of a table, unless one would take more than PART_BYTES of vectors.
PARTS = 16
PART_BYTES = 64 << 20
#: Ways to cut a part into regions; with one alone, lists would never lead out of a region.
DEALS = 3
#: Vectors of a region that are compared with each other at the start.
REGION_ROWS = 2048
#: Most vectors that a query is compared with to find where its walk starts.
STARTS = 2048
#: Lists, and queries, that are worked on at a time.
SLAB = 256
WALKS = 64


def usable_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows of ``df`` with an id and a finite, non-zero vector, and these two as ``id`` and ``vector``."""
    v = df[vector]
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return df.where(df[id_column].isNotNull() & sound).withColumns({"id": df[id_column].cast("long"), "vector": v.cast("array<float>")})


def keep_nearest(near: np.ndarray, products: np.ndarray, new: np.ndarray, rows: np.ndarray, ids: np.ndarray, found: np.ndarray) -> None:
    """Take ``ids``, which their lists don't hold yet, into the lists ``rows`` where they are nearer than others, and mark them new."""
    width = near.shape[1]
    order = np.lexsort((-found, rows))
    rows, ids, found = rows[order], ids[order], found[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    rows, ids, found, place = (x[place < width] for x in (rows, ids, found, place))
    touched, at = np.unique(rows, return_inverse=True)
    wide = [np.concatenate([x[touched], np.full((len(touched), width), fill, x.dtype)], axis=1)
            for x, fill in ((near, 0), (products, -np.inf), (new, False))]
    for x, values in zip(wide, (ids, found, True)):
        x[at, width + place] = values
    best = np.argsort(-wide[1], axis=1, kind="stable")[:, :width]
    for x, held in zip((near, products, new), wide):
        x[touched] = np.take_along_axis(held, best, 1)


def both_ways(near: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists joined with as many vectors that have the owner in theirs, and which members are new. The owner fills gaps."""
    rows, degree = near.shape
    to, place = near.ravel(), np.tile(np.arange(degree), rows)
    order = np.lexsort((place, to))
    to, by = to[order], order // max(1, degree)
    rank = np.arange(len(to)) - np.searchsorted(to, to)
    kept = rank < degree
    heard, news = np.repeat(np.arange(rows, dtype=near.dtype)[:, None], degree, axis=1), np.zeros(near.shape, bool)
    heard[to[kept], rank[kept]] = by[kept]
    news[to[kept], rank[kept]] = new.ravel()[order][kept]
    return np.concatenate([near, heard], axis=1), np.concatenate([new, news], axis=1)


def neighbour_graph(points: np.ndarray, settled: float) -> np.ndarray:
    """Lists of each point's neighbours, both ways, from NN-descent until a round changes at most the share ``settled``."""
    rows, degree = len(points), min(DEGREE, len(points) - 1)
    near = np.repeat(np.arange(rows, dtype=np.int32)[:, None], degree, axis=1)
    products, new = np.full(near.shape, -np.inf, np.float32), np.zeros(near.shape, bool)

    def meet(one: np.ndarray, other: np.ndarray) -> None:
        unknown = (one != other) & (near[one] != other[:, None]).all(axis=1)
        one, other = one[unknown], other[unknown]
        keep_nearest(near, products, new, one, other, np.einsum("ij,ij->i", points[one], points[other]))

    regions = ceil(rows / REGION_ROWS)
    for deal in range(DEALS if regions > 1 else 1):
        pivots = points[deal * regions:(deal + 1) * regions]
        for region in np.array_split(np.argsort(np.argmax(points @ pivots.T, axis=1), kind="stable"), regions):
            for at in range(0, len(region), SLAB):
                own = region[at:at + SLAB]
                product = points[own] @ points[region].T
                product[np.arange(len(own)), at + np.arange(len(own))] = -np.inf
                best = np.argpartition(-product, max(degree - 1, 0), axis=1)[:, :degree]
                meet(np.repeat(own, degree), region[best].ravel())
    while regions > 1 and new.mean() > settled:
        lists, news = both_ways(near, new)
        new[:] = False
        for at in range(0, rows, SLAB):
            members, fresh = lists[at:at + SLAB], news[at:at + SLAB]
            meeting = points[members]
            product = meeting @ meeting.transpose(0, 2, 1)
            nearer = (product > products[members, -1][:, :, None]) & (fresh[:, :, None] | fresh[:, None, :])
            which, one, other = np.nonzero(nearer)
            pairs = np.unique(members[which, one].astype(np.int64) * rows + members[which, other])
            meet(pairs // rows, pairs % rows)
    return both_ways(near, new)[0]


def walk(points: np.ndarray, lists: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nearest points that each query finds on its walk over the graph."""
    rows, width = len(points), min(width, len(points))
    starts = np.linspace(0, rows - 1, min(rows, max(width, min(STARTS, rows // 8)))).astype(np.int32)
    product = queries @ points[starts].T
    best = np.argsort(-product, axis=1, kind="stable")[:, :width]
    near, products = starts[best], np.take_along_axis(product, best, 1)
    left = np.ones(near.shape, bool)
    # 0 for a (query, point) that hasn't met; also tells repeats within a step apart.
    met = np.zeros(len(queries) * rows, np.int32)
    met[(np.arange(len(queries))[:, None] * rows + starts).ravel()] = 1
    while left.any():
        # A few at a time, as those found meanwhile may be nearer than the next.
        asking, place = np.nonzero(left & (np.cumsum(left, axis=1) <= max(8, width // 8)))
        left[asking, place] = False
        pairs = (asking[:, None] * rows + lists[near[asking, place]]).ravel()
        pairs = pairs[met[pairs] == 0]
        turn = np.arange(1, len(pairs) + 1, dtype=np.int32)
        met[pairs] = turn
        pairs = pairs[met[pairs] == turn]
        asking, others = pairs // rows, pairs % rows
        found = np.einsum("ij,ij->i", queries[asking], points[others])
        nearer = found > products[asking, -1]
        keep_nearest(near, products, left, asking[nearer], others[nearer], found[nearer])
    return near


def wide_enough(points: np.ndarray, lists: np.ndarray, queries: np.ndarray, width: int, wanted: int, recall: float) -> int:
    """``width``, doubled until walks find the share ``recall`` of the queries' ``wanted`` nearest points, by comparison with all points."""
    nearest_of_all = [set(np.argpartition(-(points @ q), min(wanted, len(points)) - 1)[:wanted].tolist()) for q in queries]
    while width < len(points):
        found = walk(points, lists, queries, width).tolist()
        if sum(len(a.intersection(b)) for a, b in zip(nearest_of_all, found)) >= recall * sum(map(len, nearest_of_all)):
            break
        width *= 2
    return width


def nearest(df: DataFrame, queries: Column, k: int = 20, settled: float = 0.001, width: int = 32, recall: float = 0.95,
            id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each row where ``queries`` holds: query_id, rank, vec_id, score.

    Nearness is the inner product, meant for vectors of similar length such as
    normalised embeddings. Rounds build the graph of each part until one
    changes no more than the share ``settled`` of all neighbours. A query keeps
    ``width`` vectors or more while it walks over a part: as many as a part's first
    queries need to find the share ``recall`` of their nearest there. Rows without an id or with a null, zero, partly null or non-finite vector take no part, nor do vectors of
    an unusual length; repeated ids count once. With fewer than ``k`` others, all are returned.
    """
    usable = usable_vectors(df.withColumn("asked", F.coalesce(queries, F.lit(False))), id_column, vector).select("id", "vector", "asked")
    usual, rows = usable.agg(F.mode(F.size("vector"), True), F.count(F.lit(1))).first()
    usable = usable.where(F.size("vector") == F.lit(usual))
    parts = max(PARTS, ceil(rows * (usual or 0) * 4 / PART_BYTES))
    members = usable.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asking"), "id", "vector")
    asking = usable.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, last, enough = [], None, None, max(width, k)
        for batch in batches:
            if not batch.num_rows:
                continue
            asks = batch["asking"].to_numpy(zero_copy_only=False)
            ids, points = batch["id"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(len(asks), -1)
            if not asks.all():
                held.append((ids[~asks], points[~asks]))
            if not asks.any() or not held:
                continue
            ids, points = ids[asks], points[asks]
            once = np.append(ids[0] != last, ids[1:] != ids[:-1])
            ids, points, last = ids[once], points[once], ids[-1]
            if part is None:
                part = _part(*(np.concatenate(x) for x in zip(*held)), k, settled)
                enough = wide_enough(*part[:2], points[:SLAB], enough, ceil(2 * k / parts), recall)
            for at in range(0, len(ids), WALKS):
                yield _hits(*part, ids[at:at + WALKS], points[at:at + WALKS], k, enough)

    # Of rows with the same id the least vector comes first and counts.
    found = members.union(asking).repartitionById(parts, F.col("part")).sortWithinPartitions("asking", "id", "vector") \
        .select("asking", "id", "vector").mapInArrow(search, "query_id long, hits array<struct<far: double, id: long>>")
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))
    return merged.select("query_id", F.posexplode("hits").alias("place", "hit")) \
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.far")).alias("score"))


def _part(ids: np.ndarray, points: np.ndarray, k: int, settled: float) -> tuple[np.ndarray, ...]:
    """A part's different vectors, their graph, all ids, and where those of each vector begin and how many count.

    Copies would only fill each other's lists, so the graph holds one of them.
    Of its ids, which ascend, no query needs more than ``k`` besides its own.
    """
    once = np.append(True, ids[1:] != ids[:-1])
    ids, points = ids[once], points[once] + np.float32(0)
    names = points.view(np.dtype((np.void, points.itemsize * points.shape[1]))).ravel()
    _, first, copy = np.unique(names, return_index=True, return_inverse=True)
    order = np.argsort(copy, kind="stable")
    begins = np.searchsorted(copy[order], np.arange(len(first)))
    counts = np.minimum(np.diff(np.append(begins, len(ids))), k + 1)
    # In mixed order any stretch of the points is a fair sample.
    mixed = np.random.default_rng(0).permutation(len(first))
    points = points[first[mixed]]
    return points, neighbour_graph(points, settled), ids[order], begins[mixed], counts[mixed]


def _hits(points: np.ndarray, lists: np.ndarray, ids: np.ndarray, begins: np.ndarray, counts: np.ndarray,
          asking: np.ndarray, queries: np.ndarray, k: int, width: int) -> pa.RecordBatch:
    """Each query's ``k`` nearest ids of a part, by products in double precision, equal ones by id."""
    near = walk(points, lists, queries, width)
    row, found = np.repeat(np.arange(len(asking)), near.shape[1]), near.ravel()
    far = -(points[found].astype(np.float64) * queries[row]).sum(axis=1)
    n = counts[found]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    row, far, named = np.repeat(row, n), np.repeat(far, n), ids[np.repeat(begins[found], n) + within]
    other = named != asking[row]
    row, far, named = row[other], far[other], named[other]
    order = np.lexsort((named, far, row))
    row, far, named = row[order], far[order], named[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    ends = np.searchsorted(row[kept], np.arange(len(asking) + 1)).astype(np.int32)
    hits = pa.StructArray.from_arrays([pa.array(far[kept]), pa.array(named[kept])], ["far", "id"])
    return pa.RecordBatch.from_arrays([pa.array(asking), pa.ListArray.from_arrays(pa.array(ends), hits)], ["query_id", "hits"])
