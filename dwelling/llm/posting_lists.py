"""Approximate nearest neighbours by balanced posting lists.

Vectors are grouped around centroids into lists of about equal size. A vector near the
border of several lists stands in all of them. A query searches its nearest list and all whose
centroids are at most ``reach`` times as far, so an easy query reads few lists. The reach comes
from the table itself: it is what a sample of queries needs to find its true nearest vectors.
A graph of the centroids, held in memory by every task, finds the lists of vectors and queries.

A query looks into its nearest lists first. The products found there are a floor that the
vectors of its other lists must reach, so the rows that a query brings back hardly grow with
the number of lists it reads.

Nearness is the largest inner product. One more component gives all vectors the same
length, which makes it the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwelling.session import materialize

_BLOCK = 2048  # vectors or queries of a list that are compared at once


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1)))


class CentroidGraph:
    """Centroids, each linked with its nearest ones and a few far ones."""

    def __init__(self, centroids: np.ndarray, near: int = 16, far: int = 4, seed: int = 0):
        self.centroids, n = centroids, len(centroids)
        draw = np.random.default_rng(seed)
        closest = [np.argsort(_distances(centroids[k:k + 512], centroids), axis=1)[:, 1:near + 1] for k in range(0, n, 512)]
        self.links = np.concatenate([np.concatenate(closest), draw.integers(0, n, (n, far))], axis=1)
        self.entries = draw.permutation(n)[:8]

    def nearest(self, vectors: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``many`` nearest centroids of each vector found by walking the graph, and their distances."""
        many = min(many, len(self.centroids))
        width = 2 * many + 8
        rows = np.arange(len(vectors))[:, None]
        norms, squares = (vectors**2).sum(1)[:, None], (self.centroids**2).sum(1)

        def measured(ids: np.ndarray) -> np.ndarray:
            return np.maximum(0, norms + squares[ids] - 2 * np.einsum("ijk,ik->ij", self.centroids[ids], vectors))

        ids = np.tile(self.entries, (len(vectors), 1))
        far, seen = measured(ids), np.zeros(ids.shape, bool)
        while True:
            open_ = np.where(seen, np.inf, far)
            pick = np.argsort(open_, axis=1)[:, :4]
            if not np.isfinite(open_[rows, pick[:, :1]]).any():
                break
            seen[rows, pick] = True
            new = self.links[ids[rows, pick]].reshape(len(vectors), -1)
            ids, far, seen = (np.concatenate(x, axis=1) for x in ((ids, new), (far, measured(new)), (seen, np.zeros(new.shape, bool))))
            order = np.lexsort((~seen, ids), axis=1)  # of equal centroids the one already walked from stands first
            ids, far, seen = ids[rows, order], far[rows, order], seen[rows, order]
            far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
            best = np.argsort(far, axis=1, kind="stable")[:, :width]
            ids, far, seen = ids[rows, best], far[rows, best], seen[rows, best] | ~np.isfinite(far[rows, best])
        return ids[:, :many], np.sqrt(far[:, :many])


    def within(self, vectors: np.ndarray, reach: float, many: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vector row, centroid, order from 0) of all centroids found at most ``reach`` times as far as the nearest one.

        Starts with the ``many`` nearest and takes twice as many for vectors whose last one is still within reach.
        """
        if many < len(self.centroids):
            ids, far = self.nearest(vectors, many)
        else:
            far = _distances(vectors, self.centroids)
            ids = np.argsort(far, axis=1)
            far = np.take_along_axis(far, ids, axis=1)
        near = far <= (far[:, :1] + 1e-9) * reach * (1 + 1e-9)
        open_ = near[:, -1] & (many < len(self.centroids))
        row, order = np.nonzero(near & ~open_[:, None])
        found = row, ids[row, order], order
        if open_.any():
            rest = np.flatnonzero(open_)
            row, ids, order = self.within(vectors[rest], reach, 2 * many)
            found = tuple(np.append(a, b) for a, b in zip(found, (rest[row], ids, order)))
        return found


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """k-means in which a centroid with more than its share of vectors becomes less attractive."""
    draw = np.random.default_rng(seed)
    centroids = sample[draw.choice(len(sample), lists, replace=False)].copy()
    price = np.zeros(lists)
    for _ in range(rounds):
        label = np.concatenate([(_distances(sample[k:k + 2048], centroids)**2 + price).argmin(1) for k in range(0, len(sample), 2048)])
        sizes = np.bincount(label, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, label, sample)
        full = sizes > 0
        centroids[full] = sums[full] / sizes[full, None]
        centroids[~full] = sample[draw.integers(0, len(sample), (~full).sum())]
        spread = ((sample - centroids[label])**2).sum(1).mean()
        price += 0.1 * spread * np.clip(sizes * lists / len(sample) - 1, -1, 1)
    return centroids[full]


def _raised(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with the component that makes each ``length`` long."""
    rest = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(1)))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def best_products(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, product) of each query's ``k`` largest products, ties to smaller ids.

    Products are summed in the order of the components, so equal vectors get equal ones wherever they stand.
    """
    rough = queries @ vectors.T
    if len(vectors) > k:
        limit = np.partition(rough, -k, axis=1)[:, -k]
        slack = 1e-12 * (np.abs(queries) @ np.abs(vectors).max(0))
        q, v = np.nonzero(rough >= (limit - slack)[:, None])
    else:
        q, v = (x.ravel() for x in np.indices(rough.shape))
    exact = np.zeros(len(q))
    for d in range(queries.shape[1]):
        exact += queries[q, d] * vectors[v, d]
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    return q[top], v[top], exact[top]


def nearest_of_all(vectors: DataFrame, probes: np.ndarray, many: int) -> DataFrame:
    """(probe, near, score): the ``many`` largest products of each probe over all rows (id, v), by comparing every one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.zeros((len(probes), 0), np.int64), np.zeros((len(probes), 0))
        for batch in batches:
            new = np.broadcast_to(batch.column(0).to_numpy(), (len(probes), batch.num_rows))
            ids, scores = np.concatenate([ids, new], axis=1), np.concatenate([scores, probes @ _matrix(batch.column(1)).T], axis=1)
            if scores.shape[1] > many:
                top = np.argpartition(scores, -many, axis=1)[:, -many:]
                ids, scores = np.take_along_axis(ids, top, axis=1), np.take_along_axis(scores, top, axis=1)
        probe = np.repeat(np.arange(len(probes)), ids.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(ids.ravel()), pa.array(scores.ravel())], ["probe", "near", "score"])

    found = vectors.select("id", "v").mapInArrow(compare, "probe long, near long, score double")
    place = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "near"))
    return found.withColumn("place", place).where(F.col("place") <= many).drop("place")


def needed_reach(far: np.ndarray, probe: np.ndarray, near: np.ndarray, held: np.ndarray, recall: float) -> float:
    """The smallest reach at which the share ``recall`` of the true neighbours stands in a list that is searched.

    ``far`` has each probe's distance to every centroid; list ``held`` holds the vector ``near``, a neighbour of ``probe``.
    """
    if not len(probe):
        return np.inf
    ratio = far[probe, held] / (far.min(axis=1)[probe] + 1e-9)
    order = np.lexsort((ratio, near, probe))
    probe, near, ratio = probe[order], near[order], ratio[order]
    first = np.append(True, (probe[1:] != probe[:-1]) | (near[1:] != near[:-1]))
    return float(np.quantile(ratio[first], recall, method="higher"))


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           list_size: int = 400, copies: int = 4, border: float = 1.15, recall: float = 0.95,
           probes: int = 256, sample: int = 40_000) -> DataFrame:
    """The ``k`` nearest found vectors of every row where ``is_query`` is true, its own id left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the inner product in double precision), ties to the
    smaller id. Null ids, and vectors that are null, zero, of a rarer dimension than the most common one, or hold a
    null or non-finite component take no part. Of rows that share an id, the one with the smallest vector counts.

    Centroids are fitted on up to ``sample`` vectors, one per ``list_size`` vectors and an eighth of the sample at most; all
    vectors are indexed. ``probes`` queries are compared with every vector, and all queries search as far as these need
    to find the share ``recall`` of their nearest ones. A query whose lists hold fewer than ``k`` others searches all lists. Equal vectors are indexed once, with their ``k + 1`` smallest ids: no other can be a result.
    """
    spark = vectors.sparkSession
    value = vectors[f"`{vector_col}`"].cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(vectors[f"`{id_col}`"].alias("id"), value.alias("v"), is_query.alias("asked"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)))
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension = common["size"] if common else 0
    rows = rows.where(F.size("v") == dimension).groupBy("id").agg(F.min(F.struct("v", "asked")).alias("x")).select("id", "x.v", "x.asked")
    rows = materialize(rows, "vectors")
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = (rows.withColumn("place", place).where(F.col("place") <= k + 1)
                .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("id", F.col("ids")[0]))
    distinct = materialize(distinct, "distinct-vectors")
    count, longest = distinct.agg(F.count("*"), F.sqrt(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    if not count:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)

    drawn = _matrix(distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toArrow().column(0))
    lists = max(1, min(len(drawn) // 8, -(-count // list_size)))
    shared = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(_raised(drawn, longest), lists)))

    def as_long(x: np.ndarray) -> np.ndarray:
        """Queries made as long as the longest vector, which changes no order of their products."""
        return np.pad(x * (longest / np.linalg.norm(x, axis=1))[:, None], ((0, 0), (0, 1)))

    def assign(reach: float | None = None):
        """Deal vectors to the lists that hold them or, with a reach, queries to those they search, marking the first ones."""
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, _BLOCK):
                    batch = whole.slice(start, _BLOCK)
                    x = _matrix(batch.column(1))
                    if reach is None:
                        ids, far = shared.value.nearest(_raised(x, longest), copies)
                        row, order = np.nonzero(far <= far[:, :1] * border + 1e-9)
                        found = ids[row, order]
                    else:
                        row, found, order = shared.value.within(as_long(x), reach)
                    first = order < np.sqrt(np.bincount(row, minlength=len(x)))[row]
                    for k in range(0, len(row), _BLOCK):
                        taken = batch.take(pa.array(row[k:k + _BLOCK]))
                        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found[k:k + _BLOCK].astype(np.int32)),
                                                          pa.array(first[k:k + _BLOCK])], ["id", "v", "list", "first"])
        return deal

    schema = "id long, v array<double>, list int, first boolean"
    lists_of = materialize(distinct.select("id", "v").mapInArrow(assign(), schema), "posting-lists")
    # Not in the order of the centroids' sample: its vectors lie closer to them than others do.
    drawn = rows.where("asked").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(probes).select("id", "v").toArrow()
    if not drawn.num_rows:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    tried = _matrix(drawn.column("v"))
    truth = nearest_of_all(distinct, tried, k + 1).join(lists_of.select(F.col("id").alias("near"), "list"), "near").toPandas()
    truth = truth[truth["near"] != drawn.column("id").to_numpy()[truth["probe"]]]  # a query's own vector is no result
    reach = needed_reach(_distances(as_long(tried), shared.value.centroids), *(truth[c].to_numpy() for c in ("probe", "near", "list")), recall)

    def best(left: pa.Table, right: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        if left.num_rows and right.num_rows:
            ids = right.column("id").to_numpy()
            q, v, score = best_products(_matrix(left.column("v")), _matrix(right.column("v")), ids, k + 1)
            yield q, ids[v], score

    def look(left: pa.Table, right: pa.Table) -> pa.Table:
        """One row per query: what it finds in this list."""
        found = pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.struct([("score", pa.float64()), ("near", pa.int64())])))], ["query_id", "found"])
        for q, near, score in best(left, right):
            starts = np.flatnonzero(np.append(True, q[1:] != q[:-1]))
            pairs = pa.StructArray.from_arrays([pa.array(score), pa.array(near)], ["score", "near"])
            listed = pa.ListArray.from_arrays(pa.array(np.append(starts, len(q)), pa.int32()), pairs)
            found = pa.table([left.column("id").to_numpy()[q[starts]], listed], ["query_id", "found"])
        return found

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        """The products of each query in this list that reach its floor."""
        found = [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())]
        for q, near, score in best(left, right):
            high = score >= left.column("floor").to_numpy()[q]
            found = [left.column("id").to_numpy()[q[high]], near[high], score[high]]
        return pa.table(found, ["query_id", "near", "score"])

    def found_within(queries: DataFrame, reach: float) -> DataFrame:
        asked = materialize(queries.select("id", "v").mapInArrow(assign(reach), schema), "query-lists")
        # Long lists and lists with many queries are cut into blocks, every one of which meets every other.
        blocks = F.ceil(F.count("*") / _BLOCK).cast("int")
        sizes = lists_of.groupBy("list").agg(blocks.alias("parts")).join(asked.groupBy("list").agg(blocks.alias("turns")), "list")
        sizes = F.broadcast(sizes)  # a row per centroid
        part, turn = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.pmod(F.xxhash64("id"), F.col("turns")).cast("int")
        held = lists_of.join(sizes, "list").select("list", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "id", "v")
        wanted = asked.join(sizes, "list").select(
            "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), turn.alias("turn"), "id", "v", "first")

        key = ["list", "part", "turn"]
        looked = wanted.where("first").groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(
            look, "query_id long, found array<struct<score:double,near:long>>")
        different = F.array_distinct(F.flatten(F.collect_list("found")))  # a vector stands in several lists
        kth = F.try_element_at(F.sort_array(different, asc=False), F.lit(k + 1))["score"]
        floors = looked.groupBy(F.col("query_id").alias("id")).agg(kth.alias("floor"))
        floors = materialize(floors, "floors")
        bounded = wanted.join(floors.hint("merge"), "id", "left").fillna(float("-inf"), ["floor"])  # few or no vectors in the first lists
        pairs = bounded.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(
            compare, "query_id long, near long, score double")
        nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "near")
        pairs = pairs.groupBy("query_id", "near").agg(F.max("score").alias("score"))
        pairs = pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
        results = (pairs.join(distinct.select(F.col("id").alias("near"), "ids"), "near")
                   .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    results = materialize(found_within(rows.where("asked"), reach), "nearest")
    found = results.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = materialize(rows.where("asked").join(found.hint("merge"), "id", "left_anti"), "short-queries")
    if short.isEmpty():
        return results
    # Their lists hold too few vectors, so they search all lists.
    return results.join(short.select(F.col("id").alias("query_id")).hint("merge"), "query_id", "left_anti").unionByName(found_within(short, np.inf))
