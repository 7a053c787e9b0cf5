"""Exact top-k inner-product search that reads sorted lists in order.

Each dimension of the candidate vectors is a list sorted by component. A query reads every list
from the end that suits the sign of its own component. What has been read of a candidate counts
as it is; what has not lies between the last value read and the list's far end. That gives an
upper and a lower bound of every score. Once few candidates can still reach the k-th best lower
bound, reading stops and only their final scores are resolved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.plans.tables import table
from tessera.session import work_path

TOP = 20
SCALE = 64
DEPTHS = (0.75, 0.9)  # shares of the lists after which the bounds are compared
PART_ROWS = 16_384
_FOUND = "query long, query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component as a double; null for a vector that is null, empty
    or holds null or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floored = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(usable & (F.size(vector) > 0), floored)


class SortedLists:
    """The lists of one set of candidates."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.lists = vectors, np.sort(vectors, 0)

    def bounds(self, queries: np.ndarray, depth: float) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after reading that share of every list."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        n = len(self.lists)
        last = min(n, max(1, round(depth * n))) - 1
        high, low = self.lists[n - 1 - last], self.lists[last]  # last values read from either end
        v = self.vectors
        upper = up @ np.maximum(v, high).T + down @ np.minimum(v, low).T
        lower = (up @ np.where(v >= high, v, self.lists[0]).T
                 + down @ np.where(v <= low, v, self.lists[-1]).T)
        return lower, upper

    def search(self, queries: np.ndarray, k: int, spare: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, candidate number and score of all candidates that may be among the ``k``
        best of a query, ties included. Reading stops once a query has ``spare * k`` or 2 % of the
        candidates left on average."""
        n, k = len(self.vectors), min(k, len(self.vectors))
        few = max(0.02, spare * k / n)
        for depth in DEPTHS:
            lower, upper = self.bounds(queries, depth)
            least = np.partition(lower, n - k, 1)[:, n - k, None]
            may = upper >= least
            if may.mean() <= few:  # outsiders cannot qualify any more
                query, at = np.nonzero(may)
                return query, at, np.einsum("ij,ij->i", queries[query], self.vectors[at])
        scores = queries @ self.vectors.T  # the lists are read to their ends: both bounds are the score
        query, at = np.nonzero(scores >= np.partition(scores, n - k, 1)[:, n - k, None])
        return query, at, scores[query, at]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query row of ``vectors``
    (``vec_id``, ``vector`` of whole numbers as doubles): ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``. Ties go to the smaller ``vec_id``.

    Every row is a candidate of every query but itself; rows that share a ``vec_id`` count one by
    one. Vectors that are null take no part, and only vectors of equal length are compared.
    Scores are exact below 2**53. An empty table gives no rows.

    Candidates are dealt into parts, and blocks of queries visit each part. A part returns at most
    ``k`` rows a query, so neither a task nor the driver holds more than one part and one block.
    """
    spark = vectors.sparkSession
    stored = work_path(spark, "vectors")
    (vectors.where("vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("is_query"))
     .withColumns({"row": F.monotonically_increasing_id(), "width": F.size("vector")}).write.parquet(stored))
    rows = spark.read.parquet(stored)
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, -(-n // PART_ROWS))  # large ones, as more of their candidates can be ruled out
    blocks = max(1, -(-n_queries // PART_ROWS), min(-(-tasks // parts), -(-n_queries // 256)))
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Read again, as Spark drops columns of a cogroup's second side where both come from one frame.
    candidates = spark.read.parquet(stored).withColumn("part", deal(parts)).withColumn("block", every(blocks))
    queries = rows.where("is_query").withColumn("block", deal(blocks)).withColumn("part", every(parts))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if len(asked) and len(offered):
            width = asked["width"][0].as_py()
            q, v = _matrix(asked["vector"], width), _matrix(offered["vector"], width)
            if np.abs(q).sum(1).max() * np.abs(v).max() < 1 << 23:
                q, v = q.astype("f4"), v.astype("f4")  # whole numbers of this size are exact
            lists, ids = SortedLists(v), offered["vec_id"].to_numpy()
            row, own, own_id = offered["row"].to_numpy(), asked["row"].to_numpy(), asked["vec_id"].to_numpy()
            kept = []
            for a in range(0, len(q), 256):
                query, at, score = lists.search(q[a:a + 256], k + 1)  # the query itself may be one
                query = query + a
                other = own[query] != row[at]
                query, at, score = query[other], at[other], score[other]
                order = np.lexsort((ids[at], -score, query))
                query, at, score = query[order], at[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                kept.append((own[query[best]], own_id[query[best]], ids[at[best]], score[best].astype(np.int64)))
            found = [np.concatenate(x) for x in zip(*kept)]
        return pa.table(dict(zip(("query", "query_id", "vec_id", "score"), found)))

    key = ("width", "part", "block")
    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(search, _FOUND)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth row of ``embeddings`` among all other rows."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
