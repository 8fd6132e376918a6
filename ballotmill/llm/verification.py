"""Exact verification of candidate sets without materializing a row per pair.

Sets that co-occur in the posting lists are partitioned by family into blocks of bounded size. Two blocks that
share a candidate pair form a tile, whose intersection sizes all come from one matrix product. Each tile returns
only a spanning forest of its links and the link count per set.

In a family too large for one block, the *core* consists of the sets within half the distance threshold of the
family's majority set. Jaccard distance is a metric, so by the triangle inequality all core members are linked
and need no pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.llm.blocks import Words, parent_indices, segment_sums
from ballotmill.llm.segments import JaccardSimilarity
from ballotmill.llm.texts import join_texts
from ballotmill.operators.components import merge_labels
from ballotmill.operators.joins import join_skewed
from ballotmill.operators.reuse import materialize

BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 1 << 10

_COLUMNS_PER_PRODUCT = 2048
_GROUP_KEY = ["family", "is_core"]


def verify_candidates(
    postings: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return rows of ``set_id``, a ``leader`` that it is connected to, and ``n_links`` to documents of other sets.

    The rows span every connected component. Summing ``n_links`` per set gives its exact link count.
    """
    candidates = materialize(
        join_texts(materialize(_partition_candidates(postings, sets)), texts).drop(
            "key"
        )
    )
    core = materialize(
        _find_core_members(candidates.filter(F.col("n_parts") > 1), similarity)
    )
    assigned = candidates.join(
        core.select("set_id", F.lit(True).alias("is_core")), "set_id", "left"
    )
    assigned = assigned.fillna({"is_core": False}).withColumn(
        "block", F.struct(*_GROUP_KEY, "part")
    )

    tiles = assigned.join(_partner_blocks(postings, assigned), "set_id").select(
        F.sort_array(F.array("block", "partner")).cast("string").alias("tile"),
        (F.col("block") <= F.col("partner")).alias("is_left"),
        (F.col("block") >= F.col("partner")).alias("is_right"),
        *["set_id", "n_copies", "text"],
    )
    schema = "set_id bigint, leader bigint, n_links bigint"
    tile_links = tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_links_in_tile(tile, similarity), schema
    )

    core_stats = core.groupBy("family").agg(
        F.min("set_id").alias("leader"), F.sum("n_copies").alias("n_members")
    )
    core_links = join_skewed(core, core_stats, ["family"], ["set_id"])
    return materialize(
        tile_links.union(
            core_links.select(
                "set_id", "leader", F.col("n_members") - F.col("n_copies")
            )
        )
    )


def _partition_candidates(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each candidate a ``family`` (the smallest set ID in any of its posting lists) and a ``part`` within it."""
    min_ids = postings.groupBy("signature").agg(F.min("set_id").alias("head"))
    families = (
        join_skewed(postings, min_ids, ["signature"], ["set_id"])
        .groupBy("set_id")
        .agg(F.min("head").alias("family"))
    )
    members = materialize(families.join(sets, "set_id"))
    block_fraction = F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    part_counts = members.groupBy("family").agg(
        F.ceil(F.sum(block_fraction)).alias("n_parts")
    )
    part = F.pmod(F.xxhash64("set_id"), "n_parts").alias("part")
    joined = join_skewed(members, part_counts, ["family"], ["set_id"])
    return joined.select("set_id", "key", "n_copies", "family", "n_parts", part)


def _find_core_members(
    large_families: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find each family's core members. Any centre gives correct results, so one block's majority set suffices."""

    def compute_centre(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            similarity.sets(block["text"].combine_chunks())[0], return_counts=True
        )
        centre = pa.array([shingles[2 * counts > len(block)].tobytes()])
        return (
            block.select(["family", "n_parts"])
            .slice(0, 1)
            .append_column("centre", centre)
        )

    def filter_near_centre(block: pa.Table, centres: pa.Table) -> pa.Table:
        shingles, offsets = similarity.sets(block["text"].combine_chunks())
        centre = np.frombuffer(b"".join(centres["centre"].to_pylist()), np.uint64)
        overlap = segment_sums(np.isin(shingles, centre), offsets)
        numer, denom = ((1 + similarity.threshold) / 2).as_integer_ratio()
        is_near = denom * overlap >= numer * (np.diff(offsets) + len(centre) - overlap)
        return block.select(["set_id", "family", "n_copies"]).filter(pa.array(is_near))

    first_blocks = large_families.filter(F.col("part") == 0).groupBy("family")
    centres = first_blocks.applyInArrow(
        compute_centre, "family bigint, n_parts bigint, centre binary"
    )
    centres = centres.select(
        "family",
        F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"),
        "centre",
    )
    blocks = large_families.groupBy("family", "part").cogroup(
        materialize(centres).groupBy("family", "part")
    )
    return blocks.applyInArrow(
        filter_near_centre, "set_id bigint, family bigint, n_copies bigint"
    )


def _partner_blocks(postings: DataFrame, assigned: DataFrame) -> DataFrame:
    """Return the ``partner`` blocks that each set must be compared with.

    A partner block contains a set with the same signature and the opposite ``is_probe`` value.
    Core members skip the blocks of their own core.
    """
    block_postings = materialize(
        postings.join(assigned.select("set_id", *_GROUP_KEY, "part"), "set_id")
    )
    targets = block_postings.groupBy(
        "signature",
        (~F.col("is_probe")).alias("is_probe"),
        F.struct(*_GROUP_KEY).alias("other"),
    )
    targets = targets.agg(F.sort_array(F.collect_set("part")).alias("parts"))
    return (
        join_skewed(block_postings, targets, ["signature", "is_probe"], ["set_id"])
        .filter(~(F.col("is_core") & (F.struct(*_GROUP_KEY) == F.col("other"))))
        .select("set_id", "other", "parts")
        .distinct()
        .select("set_id", "other.*", F.explode("parts").alias("part"))
        .select("set_id", F.struct(*_GROUP_KEY, "part").alias("partner"))
        .distinct()
    )


def _find_links_in_tile(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    shingles, rows = _assign_shingle_ids(
        similarity.words(tile["text"].combine_chunks()), similarity.n
    )
    sizes = np.bincount(rows, minlength=len(tile))
    overlap = _count_shared_shingles(shingles, rows, left, right, len(tile))

    numer, denom = similarity.threshold.as_integer_ratio()
    is_link = (
        denom * overlap >= numer * (sizes[left, None] + sizes[right] - overlap)
    ) & (left[:, None] != right)
    n_links = np.zeros(len(tile), np.int64)
    n_links[left], n_links[right] = is_link @ n_copies[right], n_copies[left] @ is_link
    left_idx, right_idx = np.nonzero(is_link)
    leaders = ids[merge_labels(np.arange(len(tile)), left[left_idx], right[right_idx])]
    return pa.table({"set_id": ids, "leader": leaders, "n_links": n_links}).filter(
        pa.array(n_links > 0)
    )


def _assign_shingle_ids(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle ID, text index) pairs, sorted by shingle. IDs are dictionary-encoded, not hashed."""
    columns, offsets = words.shingles(n, words.codes.astype(np.int64) + 1)
    shingle_ids = next(columns)
    for column in columns:
        combined_codes = pa.array(shingle_ids * (len(words.distinct) + 1) + column)
        shingle_ids = (
            combined_codes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    pairs = np.sort(shingle_ids * len(offsets) + parent_indices(offsets))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(offsets))


def _count_shared_shingles(
    shingles: np.ndarray,
    rows: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Count the shingles shared by each left/right row pair. Shingles unique to one row need no matrix column."""
    is_repeated = np.bincount(shingles) > 1
    columns = (np.cumsum(is_repeated) - 1)[shingles[is_repeated[shingles]]]
    rows = rows[is_repeated[shingles]]
    overlap = np.zeros((len(left), len(right)), np.int64)
    n_columns = np.count_nonzero(is_repeated)
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (n_rows, min(_COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
