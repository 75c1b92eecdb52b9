"""Partition rows into equal-sized shards with similar metadata, using the leaves of a k-d tree.

Each node is split at the byte-weighted median of its widest dimension. All nodes at the same depth
are split together with one range shuffle and running totals, so no node is sorted in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pricewright.llm.corpus import unwrap_row, wrap_row, text_or_empty
from pricewright.llm.ranking import with_rank
from pricewright.operators.common.joins import LookupTable
from pricewright.operators.common.ordering import with_running_totals
from pricewright.sources.scratch import materialize

TARGET_BYTES = 2**30

# A group may be split only if its size exceeds both the largest row and this fraction of a shard.
_UNCUT_SHARE = 0.01


def text_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the end-of-document marker."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def _coordinate_columns(
    df: DataFrame, dimensions: Sequence[Column]
) -> dict[str, Column]:
    """Cast each dimension to a finite double or a string, keyed by its internal column name."""
    coordinates = {}
    for index, (value, field) in enumerate(
        zip(dimensions, df.select(*dimensions).schema)
    ):
        if isinstance(field.dataType, NumericType):
            value = value.cast("double")
            coordinates[f"axis{index}"] = F.when(F.abs(value) < math.inf, value)
        else:
            coordinates[f"axis{index}"] = F.coalesce(value.cast("string"), F.lit(""))
    return coordinates


def _axis_extent(points_df: DataFrame, axis: str) -> Column:
    """Aggregate an axis to its range if numeric, or else its approximate distinct count minus one."""
    if isinstance(points_df.schema[axis].dataType, NumericType):
        return F.coalesce(F.max(axis) - F.min(axis), F.lit(0.0))
    return (F.approx_count_distinct(axis) - 1).cast("double")


def _split_nodes(points_df: DataFrame, extents: dict[str, float]) -> DataFrame:
    """Split all nodes at one depth. ``shard`` is a node's first leaf and ``leaves`` its leaf count."""
    widths = F.array(
        [
            _axis_extent(points_df, axis) / (global_extent or 1)
            for axis, global_extent in extents.items()
        ]
    )
    widest_axis = F.array_position(widths, F.array_max(widths))
    nodes_df = points_df.groupBy("shard").agg(widest_axis.alias("widest"))
    sort_keys = {
        f"key{index}": F.when(F.col("widest") == index, F.col(axis))
        for index, axis in enumerate(extents, 1)
    }
    keyed_df = points_df.join(F.broadcast(nodes_df), "shard").withColumns(sort_keys)
    running_totals_df = with_running_totals(
        keyed_df, ["shard"], [*sort_keys, "group", "member"], ["weight"]
    )

    n_left_leaves = F.floor(F.col("leaves") / 2).cast("int")
    weight_midpoint = F.col("weight_through") - F.col("weight") / 2
    is_right_child = weight_midpoint > F.col("weight_total") * (
        n_left_leaves / F.col("leaves")
    )
    child_columns = {
        "shard": F.col("shard") + F.when(is_right_child, n_left_leaves).otherwise(0),
        "leaves": F.when(is_right_child, F.col("leaves") - n_left_leaves).otherwise(
            n_left_leaves
        ),
    }
    return running_totals_df.withColumns(child_columns).select(points_df.columns)


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    group: Column,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index per shard) to rows with a doc_id.

    Nodes are split until the leaves reach ``target_bytes``, or into ``shards`` equal parts if given.
    A node with an odd leaf count is split in proportion to its children's leaf counts. Dimension
    widths are normalised against the whole table, and ties go to the earlier dimension.

    Rows with the same ``group`` use the group's minimum coordinates and share a shard. To keep shards
    balanced, a group may be split, but only if it exceeds both the largest row and 1% of a shard.

    Null and non-finite coordinates sort first, a null size counts as 1, and duplicate rows get
    separate slots. Existing shard and slot columns are replaced. With too few rows, some shards
    are empty. The input is scanned several times, so it should be materialised.
    """
    axes = _coordinate_columns(df, dimensions)
    weighted_df = df.select(
        wrap_row(),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("weight"),
        F.xxhash64(group).alias("group"),
        F.xxhash64("doc_id").alias("identity"),
        *(value.alias(axis) for axis, value in axes.items()),
    )
    n_rows, total_bytes, max_row_bytes = weighted_df.agg(
        F.count("*"), F.sum("weight"), F.max("weight")
    ).first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)
    split_threshold = max(
        max_row_bytes or 0, _UNCUT_SHARE * (total_bytes or 0) / shards
    )

    agg_exprs = [
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(axis) for axis in axes),
    ]
    groups_df = weighted_df.groupBy("group").agg(*agg_exprs)
    # At most 100 groups per shard can exceed the threshold.
    oversized_df = groups_df.filter(F.col("weight") > split_threshold).select(
        "group", F.struct(*axes).alias("at")
    )
    is_oversized = F.col("at").isNotNull()
    members_df = weighted_df.join(
        F.broadcast(materialize(oversized_df)), "group", "left"
    ).withColumns(
        {"member": F.when(is_oversized, F.col("identity")).otherwise(0)}
        | {
            axis: F.when(is_oversized, F.col("at")[axis]).otherwise(F.col(axis))
            for axis in axes
        }
    )

    root_columns = {"shard": F.lit(0), "leaves": F.lit(shards)}
    points_df = materialize(
        members_df.groupBy("group", "member").agg(*agg_exprs).withColumns(root_columns)
    )
    extents = dict(
        zip(
            axes,
            points_df.agg(*(_axis_extent(points_df, axis) for axis in axes)).first(),
        )
    )
    for _ in range((shards - 1).bit_length()):
        points_df = _split_nodes(points_df, extents)

    shard_lookup = LookupTable(
        materialize(points_df.select("group", "member", "shard")), "group", "member"
    )
    assigned_df = shard_lookup.attach(members_df, ["identity"]).select(
        "row", "shard", "group", "identity"
    )
    estimated_row_counts = dict.fromkeys(range(shards), n_rows // shards)
    ranked_df = with_rank(
        assigned_df, "shard", estimated_row_counts, F.struct("identity", "group")
    )
    return unwrap_row(ranked_df, shard=F.col("shard").cast("int"), slot=F.col("rank"))


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[Column],
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Write documents as Parquet, partitioned into ``shard=<n>`` subfolders and sorted by slot."""
    assigned_df = assign_shards(
        docs, dimensions, text_size(), text_or_empty(), target_bytes
    )
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder)
