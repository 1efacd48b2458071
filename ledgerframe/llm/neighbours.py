"""Approximate nearest neighbours by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned into shards of bounded size, regardless of skew. The index is a regular
DataFrame with one row per shard and can be written to storage. Each block of queries searches every
shard, the candidates are rescored exactly, and Spark merges the per-shard top-k results.

Rows are dropped if the id is null or the vector is null, all zeros, or has a null or non-finite
component. Rows are deduplicated by id and vector. Only vectors of the same dimension are compared.
Columns other than ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerframe.llm.batches import (
    flag_run_starts,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
)
from ledgerframe.llm.hnsw import Graph
from ledgerframe.operators.keyed import repartition_by_key
from ledgerframe.sources.scratch import materialize

_SHARD_SCHEMA = (
    "dimensions int, shard long, links int, vectors binary, neighbours binary,"
    " member_counts array<int>, member_ids array<long>"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SEARCH_GROUP_KEYS = ("dimensions", "shard", "block")
_QUERY_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame, shard_size: int = 8192, links: int = 16, beam: int = 64
) -> DataFrame:
    """Index every valid row of ``vectors`` in shards of up to roughly ``shard_size`` rows.

    Each shard row holds its distinct ``vectors``, the graph's flat ``neighbours`` array, and the
    ids that share each vector. A node has up to ``2 * links`` neighbours, selected from the
    ``beam`` nearest candidates. Empty input produces an empty index.
    """
    if links < 2:
        raise ValueError("links must be at least 2")

    def build(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, links, beam)

    sharded_df = repartition_by_key(
        _hash_partition_vectors(vectors, "shard", shard_size), "dimensions", "shard"
    )
    return sharded_df.groupBy("dimensions", "shard").applyInArrow(build, _SHARD_SCHEMA)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by
    ascending id. A query's own id is excluded, and fewer than ``k`` rows are returned only if fewer
    exist. A wider ``beam`` improves recall. Vectors with the same query id share one ranking.
    """

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, max(beam, 2 * k + 2))

    shards_df = materialize(index).frame
    blocks_df = materialize(_hash_partition_vectors(queries, "block", block_size)).frame
    cogrouped = _replicate_per_group(shards_df, blocks_df, "block").cogroup(
        _replicate_per_group(blocks_df, shards_df, "shard")
    )
    candidates_df = cogrouped.applyInArrow(
        search, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _hash_partition_vectors(
    vectors_df: DataFrame, group_col: str, group_size: int
) -> DataFrame:
    """Hash the distinct valid rows into same-dimension groups of about ``group_size`` rows."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = (
        vectors_df.select(col("vec_id").cast("long"), "embedding")
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)")
        .withColumn("dimensions", size("embedding"))
    )
    group_counts_df = valid_df.groupBy("dimensions").agg(
        ceil(count("*") / group_size).alias("groups")
    )
    joined_df = valid_df.distinct().join(
        materialize(group_counts_df).for_join(), "dimensions"
    )
    group_id = pmod(xxhash64("vec_id", "embedding"), "groups")
    return joined_df.withColumn(group_col, group_id).drop("groups")


def _replicate_per_group(
    df: DataFrame, other_df: DataFrame, group_col: str
) -> GroupedData:
    """Replicate each row for every ``group_col`` group of the same dimension in ``other_df``."""
    max_group_df = materialize(
        other_df.groupBy("dimensions").agg(F.max(group_col).alias("last"))
    ).for_join()
    replicated_df = df.join(max_group_df, "dimensions").withColumn(
        group_col, expr("explode(sequence(0L, last))")
    )
    return repartition_by_key(replicated_df, *_SEARCH_GROUP_KEYS).groupBy(
        *_SEARCH_GROUP_KEYS
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors into float32 range, preserving the ordering of inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard(rows: pa.Table, links: int, beam: int) -> pa.Table:
    """Build a shard with one node per distinct vector, so duplicates cannot fill neighbour lists."""
    vec_ids = rows["vec_id"].to_numpy()
    unique_vectors, node_ids = np.unique(
        _to_matrix(rows["embedding"].combine_chunks()), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    graph = Graph.build(_scale_to_float32(unique_vectors), links, beam)
    is_float32 = rows["embedding"].type.value_type == pa.float32()
    return pa.table(
        {
            "dimensions": rows["dimensions"][:1],
            "shard": rows["shard"][:1],
            "links": pa.array([links], pa.int32()),
            "vectors": [
                unique_vectors.astype("<f4" if is_float32 else "<f8").tobytes()
            ],
            "neighbours": [graph.neighbours.astype("<i4").tobytes()],
            "member_counts": [np.bincount(node_ids).astype(np.int32)],
            "member_ids": [vec_ids[np.lexsort((vec_ids, node_ids))]],
        }
    )


def _search_shard(
    index_rows: pa.Table, query_block: pa.Table, k: int, beam: int
) -> pa.Table:
    result_batches = [
        shard.search(
            queries["vec_id"].to_numpy(), _to_matrix(queries["embedding"]), k, beam
        )
        for shard in map(
            _Shard, index_rows.to_struct_array() if len(index_rows) else ()
        )
        for queries in query_block.to_batches(_QUERY_BATCH_SIZE)
        if len(queries)
    ]
    return pa.Table.from_batches(result_batches, _SEARCH_RESULT_SCHEMA)


class _Shard:
    """A searchable shard deserialized from one index row."""

    def __init__(self, row: pa.StructScalar):
        self.counts = row["member_counts"].values.to_numpy()
        self.starts = lengths_to_offsets(self.counts)
        self.ids = row["member_ids"].values.to_numpy()
        buffer = row["vectors"].as_buffer()
        shape = (len(self.counts), row["dimensions"].as_py())
        self.vectors = np.frombuffer(
            buffer, f"<f{buffer.size // np.prod(shape)}"
        ).reshape(shape)
        neighbours = np.frombuffer(row["neighbours"].as_buffer(), "<i4")
        self.graph = Graph(
            _scale_to_float32(self.vectors), row["links"].as_py(), neighbours
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` matches after rescoring the nodes in its beam exactly."""
        candidates = self.graph.search(_scale_to_float32(queries, axis=1), beam)
        query_idx = np.nonzero(candidates >= 0)[0]
        node_ids = candidates[candidates >= 0]
        scores = np.zeros(len(node_ids))
        # Sum in component order so identical vectors get identical scores in every shard.
        for query_component, vector_component in zip(queries.T, self.vectors.T):
            scores += query_component.take(query_idx) * vector_component.take(node_ids)

        # k + 1 ids per node suffice: they are sorted, and only the query's own id is excluded.
        id_counts = np.minimum(self.counts[node_ids], k + 1)
        vec_ids = self.ids[ranges(self.starts[node_ids], id_counts)]
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        top_k = order[positions_in_runs(flag_run_starts(query_idx[order])) < k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": vec_ids[top_k],
                "score": scores[top_k],
            }
        )
