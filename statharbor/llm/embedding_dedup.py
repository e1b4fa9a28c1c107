"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity.

Identical vectors are first deduplicated into one weighted row. Each distinct vector is a member of one index cell and
probes its nearest cells. Adjacent cells are grouped into regions, so a probe is shuffled once per region rather than
once per cell, and large regions are split into tiles of bounded size. Each tile emits link counts and a spanning
forest instead of individual pairs.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from statharbor.llm.columns import digest
from statharbor.llm.components import connected_components, build_star_edges
from statharbor.llm.multi_index import (
    MultiIndex,
    pairwise_cosine_similarity,
    rescale_rows,
)
from statharbor.operators.joins import salted_join
from statharbor.sources.workspace import materialize

VECTORS_PER_CELL = 16
SAMPLE_ROWS_PER_CODE = 32
RECALL_QUERIES = 256
_PROBE_BATCH_SIZE = 128

_log = logging.getLogger(__name__)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _sample_by_hash(vectors_df: DataFrame, total_rows: int, max_rows: int) -> pa.Table:
    """Sample at most `max_rows` rows by id hash. A pre-filter limits total task output to about twice that many."""
    bucket = pmod(xxhash64("node"), lit(total_rows))
    sample = (
        vectors_df.filter(bucket < 2 * max_rows)
        .orderBy(bucket, "node")
        .limit(max_rows)
        .toArrow()
    )
    return sample if len(sample) else vectors_df.limit(max_rows).toArrow()


def _measure_recall(
    vectors_df: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    depth: int,
    threshold: float,
) -> float:
    """Return the fraction of the queries' true neighbours (by brute force over all rows) in the cells they probe."""
    query_ids = queries["node"].to_numpy()
    query_vectors = rescale_rows(_to_matrix(queries["vector"]))
    probed_cells = index.nearest_cells(query_vectors, depth)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = rescale_rows(_to_matrix(batch["vector"]))
            matches = (
                pairwise_cosine_similarity(query_vectors, vectors) >= threshold
            ) & (query_ids[:, None] != batch["node"].to_numpy())
            cells = index.cells(vectors)
            hits = sum(
                np.isin(cells[mask], probed).sum()
                for mask, probed in zip(matches, probed_cells)
                if mask.any()
            )
            yield pa.record_batch({"near": [int(matches.sum())], "met": [int(hits)]})

    n_neighbours, n_hits = (
        vectors_df.mapInArrow(count_neighbours, "near bigint, met bigint")
        .groupBy()
        .sum()
        .first()
    )
    return n_hits / n_neighbours if n_neighbours else 1.0


def _fit_index(
    vectors_df: DataFrame, threshold: float, target_recall: float, sample_rows: int
) -> tuple[MultiIndex, int]:
    """Fit the index on vectors of the most common dimension and return it with the number of cells to probe."""
    dim_counts = vectors_df.groupBy(size("vector").alias("width")).count()
    dim, n_vectors = dim_counts.orderBy(desc("count"), "width").first()
    same_dim_df = vectors_df.filter(size("vector") == dim).select("node", "vector")
    n_codes = max(
        1,
        min(
            math.isqrt(n_vectors // VECTORS_PER_CELL),
            sample_rows // SAMPLE_ROWS_PER_CODE,
        ),
    )
    sample = _sample_by_hash(same_dim_df, n_vectors, n_codes * SAMPLE_ROWS_PER_CODE)
    index = MultiIndex.fit(_to_matrix(sample["vector"]), n_codes)
    depth = index.depth_for_recall(
        _to_matrix(sample["vector"]), threshold, target_recall
    )
    while (
        recall := _measure_recall(
            same_dim_df, sample[:RECALL_QUERIES], index, depth, threshold
        )
    ) < target_recall:
        depth *= 2
    _log.info(
        "visiting %d of %d cells; recall against brute force %.3f",
        depth,
        index.codes**2,
        recall,
    )
    return index, depth


def _nearest_cells(index: MultiIndex, depth: int) -> Column:
    @arrow_udf("array<bigint>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        cells_by_row = {}
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            cells_by_row.update(
                zip(rows, index.nearest_cells(_to_matrix(vectors.take(rows)), depth))
            )
        return pa.array(
            [cells_by_row[row] for row in range(len(vectors))], pa.list_(pa.int64())
        )

    return nearest_cells("vector")


def _assign_tiles(
    indexed_df: DataFrame, cells_per_region: int, tile_rows: int
) -> DataFrame:
    """Replicate vectors across tiles so that each (member, probe) pair of a region shares exactly one `tile`."""

    def get_region(cell: Column) -> Column:
        return struct(
            size("vector").alias("width"),
            floor(cell / cells_per_region).alias("number"),
        )

    def count_blocks(n_rows: Column) -> Column:
        return ceil(n_rows / tile_rows).cast("int")

    probes = indexed_df.withColumn(
        "region", explode(array_distinct(transform("cells", get_region)))
    )
    probes = probes.withColumn(
        "at_home", F.col("region") == get_region(F.col("cells")[0])
    )
    probes = probes.withColumn(
        "cells", F.filter("cells", lambda cell: get_region(cell) == F.col("region"))
    )
    n_members = count_if("at_home")
    n_probes = count("*")
    sizes = probes.groupBy("region").agg(
        count_blocks(n_members).alias("down"), count_blocks(n_probes).alias("across")
    )
    probes = probes.join(materialize(sizes.filter("down > 0"), "regions"), "region")

    def build_assignment(row: Column, col: Column, is_member: bool) -> Column:
        tile = struct("region", row.alias("down"), col.alias("across"))
        return struct(tile.alias("tile"), lit(is_member).alias("is_member"))

    hash_block = {
        axis: pmod(F.hash("node"), F.col(axis)) for axis in ("down", "across")
    }
    all_blocks = {
        axis: sequence(lit(0), F.col(axis) - 1) for axis in ("down", "across")
    }
    probe_tiles = transform(
        all_blocks["down"],
        lambda row: build_assignment(row, hash_block["across"], False),
    )
    member_tiles = transform(
        all_blocks["across"],
        lambda col: build_assignment(hash_block["down"], col, True),
    )
    assignments = when(F.col("at_home"), concat(probe_tiles, member_tiles)).otherwise(
        probe_tiles
    )
    return probes.select("node", "copies", "vector", "cells", inline(assignments))


def _iter_candidate_blocks(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell, yield batches of probe row indices, each paired with the row indices of all its members."""
    cells = pc.list_flatten(tile["cells"]).to_numpy()
    rows = pc.list_parent_indices(tile["cells"]).to_numpy()
    is_member = tile["is_member"].to_numpy()
    primary_cells = pc.list_element(tile["cells"], 0).to_numpy()
    cells = cells[~is_member[rows]]
    rows = rows[~is_member[rows]]
    for cell in np.unique(primary_cells[is_member]):
        members = np.flatnonzero(is_member & (primary_cells == cell))
        probes = rows[cells == cell]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            yield probes[start : start + _PROBE_BATCH_SIZE], members


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the `links` count and spanning-tree `root` of each linked `node`, per tile.

    A pair is only counted when the smaller id is the probe.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = rescale_rows(_to_matrix(tile["vector"]))
        link_counts = np.zeros(len(tile), np.int64)
        forests = [np.empty((2, 0), np.int64)]
        for probes, members in _iter_candidate_blocks(tile):
            matches = (
                pairwise_cosine_similarity(vectors[probes], vectors[members])
                >= threshold
            )
            matches &= nodes[probes, None] < nodes[members]
            if matches.any():
                link_counts[probes] += matches @ copies[members]
                link_counts[members] += copies[probes] @ matches
                probe_idx, member_idx = np.nonzero(matches)
                forests.append(
                    np.stack(build_star_edges(probes[probe_idx], members[member_idx]))
                )
        leaf_rows, root_rows = build_star_edges(*np.hstack(forests))
        roots = nodes.copy()
        roots[leaf_rows] = nodes[root_rows]
        return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    return tiles.groupBy("tile").applyInArrow(
        verify_tile, "node bigint, links bigint, root bigint"
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.97,
    sample_rows: int = 65_536,
    tile_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per vector with its id, `n_links`, `component_id` (the smallest id in its component) and `kept`
    (whether its id is the component id).

    Vectors are linked if their double-precision cosine similarity is at least `threshold`, with no false positives.
    The codebooks are fitted on at most `sample_rows` vectors, but every row is indexed. Enough cells are probed to
    reach `target_recall` both for neighbours exactly at the threshold and for the true neighbours of `RECALL_QUERIES`
    sampled vectors.

    A vector gets no links if it is null, empty or zero, has a null or non-finite element, or has a null id. Rows with
    a null id get a null `component_id` and are kept. Vectors of different dimensions are never linked. Identical
    vectors and duplicate rows always are, and rows with the same id share their links. Other columns are ignored, and
    empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            f"threshold and target_recall must lie in (0, 1]; got {threshold} and {target_recall}"
        )
    rows = embeddings.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = F.col("id").isNotNull() & _is_valid_vector(F.col("vector"))
    distinct_df = (
        rows.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
    )
    distinct_df = materialize(
        distinct_df.withColumn("digest", digest("vector")), "vectors"
    )

    if n_distinct := distinct_df.count():
        index, depth = _fit_index(distinct_df, threshold, target_recall, sample_rows)
        indexed_df = materialize(
            distinct_df.drop("digest").withColumn(
                "cells", _nearest_cells(index, depth)
            ),
            "cells",
        )
        cells_per_region = max(
            1, min(index.codes, tile_rows * index.codes**2 // (2 * n_distinct))
        )
        links_df = materialize(
            _verify_candidates(
                _assign_tiles(indexed_df, cells_per_region, tile_rows), threshold
            ),
            "near-vectors",
        )
    else:
        links_df = distinct_df.select(
            "node", lit(0).alias("links"), F.col("node").alias("root")
        )

    components_df = (
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(links_df.select("node", "root")), "node", "left")
        .select("digest", "node", "copies", "links", "component_id")
    )
    keyed_df = rows.select(
        "id", digest(when(is_valid, F.col("vector"))).alias("digest")
    )
    component_id = coalesce("component_id", "node", "id")
    return salted_join(keyed_df, components_df, "digest", ["id"], "left").select(
        F.col("id").alias(id_column),
        (coalesce(F.col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
