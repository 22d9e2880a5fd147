"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards. Each tile (one block and one
shard) is an independent matrix product that keeps only the top k candidates per query. A tree
aggregation merges the partial results. Nothing is broadcast, so both inputs can be of any size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    floor,
    lit,
    pmod,
    posexplode,
    sort_array,
    transform,
    when,
    xxhash64,
)

# Maximum number of scores a task holds in memory at once.
_SCORES_PER_BATCH = 1 << 20
_LONG_MAX = 2**63 - 1


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""
    return transform(
        vector_col, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 16_384,
    shard_rows: int = 16_384,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded, and ties go to the smaller id. Scores are exact but clamped to the range of a long.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate queries are deduplicated, while duplicate candidates are ranked separately.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def search_tile(
        key: tuple, query_block: pa.Table, candidate_shard: pa.Table
    ) -> pa.Table:
        query_keys = query_block.select(["vec_id", "lot", "shard"])
        return query_keys.append_column(
            "best", _top_k_in_tile(query_block, candidate_shard.sort_by("vec_id"), k)
        )

    query_groups = _partition_and_replicate(
        _filter_valid_vectors(queries).distinct(),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    candidate_groups = _partition_and_replicate(
        _filter_valid_vectors(candidates), "shard", num_shards, "block", num_blocks
    )
    top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile,
        "vec_id long, lot long, shard long, best array<struct<cost: long, id: long>>",
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        top_k = top_k.groupBy(
            "vec_id", "lot", (col("shard") % num_shards).alias("shard")
        ).agg(F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best"))
    return top_k.select("vec_id", posexplode("best")).selectExpr(
        "vec_id AS query_id",
        "pos + 1 AS rank",
        "col.id AS vec_id",
        "-col.cost AS score",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition vectors, replicate them per partition of the other side, and group by tile."""
    return (
        vectors.withColumn("lot", xxhash64("vec_id", "vector"))
        .withColumn(partition_col, pmod("lot", lit(num_partitions)))
        .withColumn(replica_col, expr(f"explode(sequence(0L, {num_replicas - 1}L))"))
        .groupBy("block", "shard")
    )


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Array:
    """Return each query's ranked top k with negated scores. ``candidates`` must be sorted by id."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    left, right = _cast_for_exact_product(
        _to_matrix(queries["vector"]), _to_matrix(candidates["vector"])
    )
    hit_batches = [np.empty((3, 0), np.int64)]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        products = left[start : start + batch_size] @ right.T
        scores = products.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        is_self_match = query_ids[start : start + batch_size, None] == candidate_ids
        scores[is_self_match] = -_LONG_MAX - 1
        rows, columns = np.nonzero(
            _top_k_mask(scores, min(k, len(candidate_ids))) & ~is_self_match
        )
        hit_batches.append(
            np.stack([rows + start, -scores[rows, columns], candidate_ids[columns]])
        )
    hits = np.concatenate(hit_batches, axis=1)
    rows, costs, candidate_ids = hits[:, np.lexsort(hits[::-1])]
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(query_ids) + 1)),
        pa.StructArray.from_arrays([costs, candidate_ids], ["cost", "id"]),
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _cast_for_exact_product(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to doubles if every sum fits in 53 bits, otherwise to Python integers."""
    width = min(left.shape[1], right.shape[1])
    max_product = math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    )
    dtype = float if max_product * width < 2**53 else object
    return left[:, :width].astype(dtype), right[:, :width].astype(dtype)
