"""Detect near-duplicate documents using SimHash fingerprints and a binary trie self-join.

The full trie is too large for one task, so its top levels are used as the shuffle key. Two
fingerprints within Hamming distance k match exactly on at least one of any k + 1 disjoint bit sets.
Partitioning by each set in turn therefore puts every matching pair in a common subtree. Subtrees
that are still too large, for example due to skew from many near-duplicates, are split again in the
same way. Each task traverses node pairs in a subtree and emits a spanning forest, not all pairs.
"""

import math
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.components import connected_components
from pricewright.llm.corpus import doc_id, unwrap_row, wrap_row, text_or_empty
from pricewright.llm.hamming_trie import find_component_roots
from pricewright.llm.tasks import materialise
from pricewright.operators.common.joins import LookupTable, broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SUBTREE_SIZE = 2**14

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
# Target subtrees this many times smaller than the size limit, so that few need to be split again.
_HEADROOM = 16
_SUBTREE_KEYS = ["top_bits", "path"]
_EDGE_SCHEMA = "one bigint, other bigint"


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_length))))
    bit_counts = np.zeros(_BITS, np.int64)
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(words) - shingle_length + 1).tobytes()


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a row's full text as a signed 64-bit integer.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are weighted by
    frequency. Text shorter than ``shingle_words`` forms a single shingle. A bit is 1 if it is set
    in more than half of the shingles' XXH64 hashes, so null or blank text gives 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprint_bytes, ">i8").astype(np.int64))

    return simhash(text_or_empty().cast("binary"))


def _build_disjoint_masks(
    varying_bits: Column, n_masks: int, bits_per_mask: int
) -> Column:
    """Assign the varying bits round-robin to ``n_masks`` masks of up to ``bits_per_mask`` bits."""
    single_bits = F.lit((np.int64(1) << np.arange(_BITS - 1, -1, -1)).tolist())
    bits = F.slice(
        F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0),
        1,
        n_masks * bits_per_mask,
    )

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(bits, lambda _, position: position % n_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_mask)


def _replicate_to_subtrees(members_df: DataFrame, masks: Column) -> DataFrame:
    """Replicate each fingerprint once per mask, extending its subtree key with the masked bits."""
    exploded_df = members_df.select(
        "fingerprint", "top_bits", F.explode(masks).alias("mask")
    )
    top_bits = F.col("top_bits").bitwiseOR(F.col("mask"))
    path = F.col("fingerprint").bitwiseAND(top_bits)
    return exploded_df.select(
        top_bits.alias("top_bits"), path.alias("path"), "fingerprint"
    )


def _partition_into_subtrees(
    fingerprints_df: DataFrame, max_distance: int, subtree_size: int
) -> DataFrame:
    """Assign materialised fingerprints to size-bounded subtrees so each matching pair shares one."""
    depth = math.ceil(
        math.log2(max(fingerprints_df.count() * _HEADROOM / subtree_size, 2))
    )
    root_df = fingerprints_df.withColumn("top_bits", F.lit(0).cast("bigint"))
    masks = fingerprints_df.sparkSession.range(1).select(
        _build_disjoint_masks(F.lit(-1), max_distance + 1, depth)
    )
    members_df = _replicate_to_subtrees(root_df, F.lit(masks.first()[0]))
    completed_dfs = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats_df = members_df.groupBy(_SUBTREE_KEYS).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = _build_disjoint_masks(F.col("varying"), max_distance + 1, _BITS).alias(
            "masks"
        )
        oversized_df = stats_df.filter(
            F.col("size") > max(subtree_size, 2**max_distance)
        )
        split_masks_df = materialise(oversized_df.select(*_SUBTREE_KEYS, masks)).rows
        if split_masks_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, members_df)
        joined_df = LookupTable(split_masks_df, *_SUBTREE_KEYS).attach(
            members_df, ["fingerprint"]
        )
        completed_dfs.append(joined_df.filter(F.col("masks").isNull()).drop("masks"))
        members_df = materialise(
            _replicate_to_subtrees(joined_df, F.col("masks")).distinct()
        ).rows


def _build_spanning_forest(subtree: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = np.unique(subtree["fingerprint"].to_numpy().view(np.uint64))
    roots = find_component_roots(fingerprints, max_distance)
    signed = fingerprints.view(np.int64)
    component_min = signed.copy()
    np.minimum.at(component_min, roots, signed)
    return pa.table({"one": signed, "other": component_min[roots]}).filter(
        signed != component_min[roots]
    )


def with_cluster(
    df: DataFrame, max_distance: int = MAX_DISTANCE, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Add ``cluster``, the minimum fingerprint in each row's connected component.

    The input should be materialised and must have doc_id and fingerprint columns.
    ``subtree_size`` limits the data held per task and does not affect the result.
    """
    distinct_table = materialise(df.select("fingerprint").distinct())
    subtrees = _partition_into_subtrees(
        distinct_table.rows, max_distance, subtree_size
    ).groupBy(_SUBTREE_KEYS)
    edges_df = subtrees.applyInArrow(
        lambda subtree: _build_spanning_forest(subtree, max_distance), _EDGE_SCHEMA
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    distinct_table.discard()
    joined_df = LookupTable(roots_df, "fingerprint").attach(df, ["doc_id"])
    return joined_df.select(
        *df.columns, F.coalesce("root", "fingerprint").alias("cluster")
    )


def _with_group_representative(
    docs: DataFrame, row_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return doc_id, identity (``row_key``), fingerprint, cluster and leader for each row.

    The leader is the minimum identity in the row's group, or null for a single-row group.
    """
    fingerprint_col = fingerprint(shingle_words).alias("fingerprint")
    fingerprints = materialise(
        docs.select(doc_id(), row_key.alias("identity"), fingerprint_col)
    )
    clustered_df = with_cluster(fingerprints.rows, max_distance)
    representative = F.when(F.count("*") > 1, F.min("identity")).alias("leader")
    representatives = materialise(
        clustered_df.groupBy("cluster").agg(representative).dropna()
    )
    return LookupTable(representatives.rows, "cluster").attach(
        clustered_df, ["identity"]
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint (16 hex digits) and component_id (its group's minimum id).

    A group is a connected component of fingerprints linked within Hamming distance ``max_distance``.
    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    Rows with a null doc_id are still matched, and a group with only null ids has a null
    component_id. Other columns are ignored.
    """
    return _with_group_representative(
        docs, doc_id(), shingle_words, max_distance
    ).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("leader", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each near-duplicate group, unchanged.

    Ties on doc_id are broken by text hash, and exact duplicates are reduced to one row. Texts are
    shuffled only if the keys of the rows to drop are too large to broadcast.
    """
    row_key = F.struct(
        doc_id().isNull().alias("lacks_id"),
        F.coalesce(doc_id(), F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("identity")
    key_counts_df = (
        _with_group_representative(docs, row_key, shingle_words, max_distance)
        .groupBy("identity", (F.col("identity") == F.col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys_df = materialise(
        key_counts_df.filter(~F.col("leads") | (F.col("count") > 1))
    ).rows

    keyed_df = docs.select(wrap_row(), row_key)
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "identity", "left_anti"
    )
    repeated_representatives_df = duplicate_keys_df.filter("leads")
    if not repeated_representatives_df.isEmpty():
        repeated_rows_df = keyed_df.join(
            broadcast_if_small(repeated_representatives_df), "identity", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            repeated_rows_df.dropDuplicates(["identity"])
        )
    return unwrap_row(deduplicated_df)
