"""Candidate generation for the set similarity join, using an inverted index.

A set differs from any similar set by fewer than ``n_needed`` shingles, and allocates that many probe units across its
segments. A segment's first unit looks up sets with an identical subset in that segment. Its second unit uses
one-deletion neighbourhoods to also find subsets that differ by one shingle. By the pigeonhole principle, any
allocation finds every similar set, so units are assigned to the shortest posting lists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotmill.functions.batches import split_into_blocks
from ballotmill.llm.blocks import to_list_array
from ballotmill.llm.key_filter import KeyFilter
from ballotmill.llm.segments import DELETED, JaccardSimilarity
from ballotmill.llm.texts import KEY_TYPE, MAX_BROADCAST_KEYS, join_texts
from ballotmill.operators.joins import broadcast_if_short, join_skewed
from ballotmill.operators.reuse import materialize

# Minimum cost of a second unit, in posting list entries: it requires one lookup per shingle in its subset.
SECOND_UNIT_PRICE = 16

_SET_BAND_KEY = ["set_id", "band"]
_SUBSET_KEY = ["band", "n_segments", "n_needed", "subset"]
_SUBSET_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in _SUBSET_KEY)


def describe_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each text's ``key``, shingle set ``size``, 128-bit set ``digest`` and potentially ``shared`` subsets.

    Most sets can allocate all their units to unique subsets. Only the remaining sets are flagged ``must_probe``.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            yield pa.record_batch(
                {"subset": similarity.segmented(*similarity.sets(block["text"])).subset}
            )

    subset_counts = (
        texts.select("text")
        .mapInArrow(compute_signatures, "subset bigint")
        .groupBy("subset")
        .count()
    )
    shared_filter = KeyFilter.of(
        materialize(subset_counts.filter(F.col("count") > 1).select("subset")), "subset"
    )

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            shingles, offsets = similarity.sets(block["text"])
            segments = similarity.segmented(shingles, offsets)
            matches = shared_filter.passing(segments.subset)
            subsets = pa.record_batch(
                segments.describe(matches)
                | {"must_probe": segments.cannot_spare(matches)}
            ).to_struct_array()
            shared = to_list_array(
                subsets, np.searchsorted(segments.row[matches], np.arange(len(offsets)))
            )
            digests = pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1])),
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "shared": shared,
                }
            )

    schema = f"key {KEY_TYPE}, size bigint, digest binary, shared array<struct<{_SUBSET_KEY_SCHEMA}, must_probe boolean>>"
    return texts.mapInArrow(describe_batches, schema)


def candidate_lists(
    texts: DataFrame,
    distinct_sets: DataFrame,
    shared: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the probes and entries of each posting list as ``signature``, ``set_id`` and ``is_probe``.

    ``distinct_sets`` has each distinct set's ``set_id`` and ``key``; ``shared`` has its subsets from ``describe_sets``.
    Neighbourhood costs are computed only for sets whose single-unit allocation needs a posting list that costs more
    than ``SECOND_UNIT_PRICE``.
    """
    postings = materialize(shared).withColumn("signature", F.col("subset"))
    subset_costs = (
        postings.groupBy("subset")
        .agg((F.count("*") - 1).alias("price"))
        .filter(F.col("price") > 0)
    )
    exact_lookups = join_skewed(
        postings.filter("must_probe").select("set_id", *_SUBSET_KEY),
        subset_costs,
        ["subset"],
        ["set_id"],
    )
    exact_lookups = materialize(exact_lookups).withColumn("signature", F.col("subset"))
    one_unit_probes = materialize(
        _allocate_cheapest_units(
            exact_lookups.withColumn("unit", F.lit(1)), units_per_segment=1
        )
    )
    costly_bands = materialize(
        one_unit_probes.filter(F.col("price") > SECOND_UNIT_PRICE)
        .select(*_SET_BAND_KEY)
        .distinct()
    )
    costly_bands = broadcast_if_short(costly_bands, MAX_BROADCAST_KEYS)

    costly_sets = materialize(
        costly_bands.groupBy("set_id")
        .agg(F.collect_set("band").alias("bands"))
        .join(distinct_sets, "set_id")
    )
    lookups = materialize(
        _build_neighbour_lookups(join_texts(costly_sets, texts), similarity)
    )
    neighbour_index = materialize(
        _build_neighbour_index(
            texts, distinct_sets, KeyFilter.of(lookups, "signature"), similarity
        )
    )
    list_sizes = materialize(
        neighbour_index.groupBy("signature").agg(F.count("*").alias("price"))
    )
    near_lookups = join_skewed(
        KeyFilter.of(list_sizes, "signature").keep(lookups, "signature"),
        list_sizes,
        ["signature"],
        _SET_BAND_KEY,
    )
    units = _build_allocation_units(
        exact_lookups.join(costly_bands, _SET_BAND_KEY, "left_semi"), near_lookups
    )
    two_unit_probes = _allocate_cheapest_units(units, units_per_segment=2).select(
        "set_id", F.explode("signature").alias("signature")
    )

    probes = materialize(
        one_unit_probes.join(costly_bands, _SET_BAND_KEY, "left_anti")
        .select("set_id", "signature")
        .union(two_unit_probes)
    )
    entries = postings.select("set_id", "signature").union(neighbour_index)
    entries = (
        KeyFilter.of(probes, "signature")
        .keep(entries, "signature")
        .withColumn("is_probe", F.lit(False))
    )
    entries = entries.join(
        probes.select("signature").distinct(), "signature", "left_semi"
    ).distinct()
    return materialize(probes.withColumn("is_probe", F.lit(True)).unionByName(entries))


def _allocate_cheapest_units(units: DataFrame, units_per_segment: int) -> DataFrame:
    """Select the required ``units`` among those with a cost, dropping the most expensive surplus per set and band."""
    cost_desc_window = Window.partitionBy(*_SET_BAND_KEY).orderBy(
        F.desc("price"), "subset", F.desc("unit")
    )
    n_surplus = units_per_segment * F.col("n_segments") - F.col("n_needed")
    ranked = units.withColumn("rank", F.row_number().over(cost_desc_window))
    return ranked.filter(F.col("rank") > n_surplus).select(
        *_SET_BAND_KEY, "signature", "price"
    )


def _build_allocation_units(
    exact_lookups: DataFrame, near_lookups: DataFrame
) -> DataFrame:
    """Build each subset's two units and their signatures. The second requires the first, so it never costs less."""
    lookups = exact_lookups.withColumn("is_near", F.lit(False)).unionByName(
        near_lookups.withColumn("is_near", F.lit(True))
    )

    def build_unit(unit_number: int, condition: Column, min_cost: Column) -> Column:
        cost = F.greatest(F.sum(F.when(condition, F.col("price"))), min_cost)
        signatures = F.collect_list(F.when(condition, F.col("signature")))
        return F.struct(
            F.lit(unit_number).alias("unit"),
            cost.alias("price"),
            signatures.alias("signature"),
        )

    first_unit = build_unit(1, ~F.col("is_near"), F.lit(0))
    units = F.array(first_unit, build_unit(2, F.col("is_near"), first_unit["price"]))
    return (
        lookups.groupBy("set_id", *_SUBSET_KEY)
        .agg(units.alias("both"))
        .select("set_id", *_SUBSET_KEY, F.inline("both"))
    )


def _build_neighbour_lookups(
    costly_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build the second-unit lookups, which match subsets against one-deletion variants and vice versa."""

    def generate_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            segments = similarity.segmented(*similarity.sets(block["text"]))
            subset_indices = np.concatenate(
                [np.arange(len(segments.subset)), segments.parent]
            )
            signatures = np.concatenate([segments.subset | DELETED, segments.deletion])
            set_columns = {
                name: block[name].take(segments.row[subset_indices])
                for name in ("set_id", "bands")
            }
            yield pa.record_batch(
                {
                    **set_columns,
                    **segments.describe(subset_indices),
                    "signature": signatures,
                }
            )

    schema = (
        f"set_id bigint, bands array<bigint>, {_SUBSET_KEY_SCHEMA}, signature bigint"
    )
    lookups = costly_sets.select("set_id", "bands", "text").mapInArrow(
        generate_lookups, schema
    )
    return lookups.filter(F.array_contains("bands", F.col("band"))).drop("bands")


def _build_neighbour_index(
    texts: DataFrame,
    distinct_sets: DataFrame,
    lookup_filter: KeyFilter,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Index every set's subsets and one-deletion variants, keeping the signatures that pass ``lookup_filter``."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            segments = similarity.segmented(*similarity.sets(block["text"]))
            subsets = lookup_filter.passing(segments.subset)
            deletions = lookup_filter.passing(segments.deletion | DELETED)
            rows = segments.row[np.concatenate([subsets, segments.parent[deletions]])]
            signatures = np.concatenate(
                [segments.subset[subsets], segments.deletion[deletions] | DELETED]
            )[np.argsort(rows)]
            signatures_by_text = to_list_array(
                signatures, np.searchsorted(np.sort(rows), np.arange(len(block) + 1))
            )
            yield pa.record_batch(
                {"key": block["key"], "signatures": signatures_by_text}
            ).take(np.unique(rows))

    indexed = texts.mapInArrow(
        index_batches, f"key {KEY_TYPE}, signatures array<bigint>"
    ).dropDuplicates(["key"])
    return indexed.join(distinct_sets, "key").select(
        "set_id", F.explode("signatures").alias("signature")
    )
