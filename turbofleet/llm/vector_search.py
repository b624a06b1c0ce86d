"""Exact top-k search by inner product with vector-approximation files.

Beside each vector lies its approximation: for every component the number of
the cell that holds it, one byte.  Queries and vectors meet in blocks.  A scan
of the cells bounds every score from both sides; exact vectors are then read
in the order of the best score that they may have, until the k-th result is
certain.  Each block hands on k results per query at most, and the best k of
those are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from turbofleet.llm.spread import kept

CELLS = 256
#: Vectors and queries that meet at a time.  Each vector is sent once to every block of queries.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 8192
#: Queries whose bounds are held at once.
BOUNDS_AT_ONCE = 128


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _extent(batches):
    """Smallest and largest value of each component, by batch and vector length."""
    for batch in batches:
        lengths = np.diff(batch.column("vector").offsets.to_numpy())
        for width in np.unique(lengths[lengths > 0]).tolist():
            values = _matrix(pa.chunked_array([batch.column("vector").filter(pa.array(lengths == width))]), width)
            yield pa.record_batch(
                [pa.array([width] * width), pa.array(range(width)), pa.array(values.min(axis=0)), pa.array(values.max(axis=0))],
                ["width", "place", "low", "high"],
            )


def best_of_block(query: np.ndarray, scores: np.ndarray, slack: float, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, exact scores) of the ``k`` best vectors, ties to the smaller id.

    ``scores`` are approximate and at most ``slack`` away from the exact ones;
    -inf bars a vector.
    """
    reach = min(4 * k, len(scores))
    while True:
        nearest = np.argpartition(-scores, reach - 1)[:reach]
        nearest = nearest[scores[nearest] > -np.inf]
        exact = vectors[nearest] @ query
        best = np.lexsort((ids[nearest], -exact))[:k]
        certain = reach == len(scores) or len(nearest) < reach or scores[nearest].min() + slack < exact[best[-1]] - slack * 1e-9
        if certain:
            return nearest[best], exact[best]
        # All that may still reach the k-th result found so far.
        reach = min(len(scores), max(2 * reach, 1 + int((scores + slack >= exact[best[-1]]).sum())))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query (all, if fewer).

    ``queries`` and ``vectors`` share their columns; a query is not compared
    with vectors of its own id.  Returns (query_id, rank from 1, id, score:
    double), ties to the smaller id.  Rows without an id and vectors that are
    null, empty or hold null or non-finite components take no part, and
    vectors of different lengths are not compared.  Scores of whole numbers are exact up to 2^53.
    Repeated queries count once.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    shape = [F.col(id_col).alias("id"), vector.alias("vector")]
    asked = kept(queries.where(usable).select(*shape).dropDuplicates(["id"]))
    stored = kept(vectors.where(usable).select(*shape))
    extent = stored.mapInArrow(_extent, "width long, place long, low double, high double").groupBy("width", "place").agg(F.min("low"), F.max("high"))
    grids: dict[int, np.ndarray] = {}
    for width, place, low, high in extent.collect():  # two numbers for each component
        grids.setdefault(width, np.zeros((2, width)))[:, place] = low, (high - low) / (CELLS - 1) or 1.0

    @F.arrow_udf("binary")
    def cells(column: pa.Array) -> pa.Array:
        out = []
        for v in column:
            values = v.values.to_numpy()
            low, step = grids[len(values)]
            out.append(np.rint((values - low) / step).astype(np.uint8).tobytes())
        return pa.array(out, pa.binary())

    id_type = stored.schema["id"].dataType
    arrow_id = to_arrow_type(id_type)

    def search(asked_block: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if asked_block.num_rows and block.num_rows:
            width = len(asked_block.column("vector")[0])
            wanted, exact = _matrix(asked_block.column("vector"), width), _matrix(block.column("vector"), width)
            low, step = grids[width]
            near = low + step * np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint8).reshape(-1, width)
            asked_ids, ids = (t.column("id").to_numpy() for t in (asked_block, block))
            order = np.unique(ids, return_inverse=True)[1]  # also ids that are texts have an order
            slacks = np.abs(wanted) @ step * 0.5000001
            for at in range(0, len(wanted), BOUNDS_AT_ONCE):
                bounds = wanted[at : at + BOUNDS_AT_ONCE] @ near.T
                bounds[asked_ids[at : at + BOUNDS_AT_ONCE, None] == ids[None]] = -np.inf
                for i, scores in enumerate(bounds, at):
                    if scores.max() > -np.inf:
                        places, exact_scores = best_of_block(wanted[i], scores, slacks[i], exact, order, k)
                        found.append((np.full(len(places), asked_ids[i]), ids[places], exact_scores))
        columns = zip(*found, strict=True)
        return pa.table([pa.array(np.concatenate(c).tolist(), t) for c, t in zip(columns, (arrow_id, arrow_id, pa.float64()), strict=True)], names=["query_id", "id", "score"])

    blocks, query_blocks = (-(-t.count() // size) or 1 for t, size in ((stored, VECTOR_BLOCK), (asked, QUERY_BLOCK)))
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = ["width", "block", "query_block"]
    left = asked.select("id", "vector", F.size("vector").alias("width"), own(query_blocks, 1).alias("query_block"), every(blocks).alias("block"))
    right = stored.select("id", "vector", cells("vector").alias("cells"), F.size("vector").alias("width"), own(blocks, 2).alias("block"))
    right = right.withColumn("query_block", every(query_blocks))
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, f"query_id {id_type.simpleString()}, id {id_type.simpleString()}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
