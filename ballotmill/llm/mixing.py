"""Mix sources to target weights with Sainte-Lague apportionment, using only DataFrame operations.

The mix is a sequence of blocks with a fixed word count, split into shards. Each block is allocated to the source
with the highest quotient ``target / (2 * allocated blocks + 1)``, which gives every shard integer quotas without
accumulating rounding error. The seed determines which blocks are sampled: it orders each source's documents,
which are concatenated and split into blocks, and selects the starting block. Quotas consume consecutive blocks
from there and wrap around when upsampling, so no word is repeated until all of the source's words have been used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotmill.llm.texts import WORD, count_matches, document_key, text_or_empty
from ballotmill.operators.joins import join_lookup, join_null_safe
from ballotmill.operators.ordering import position, running_sum, with_window_columns
from ballotmill.operators.reuse import materialize

MIN_BLOCKS_PER_SOURCE = 100

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix."""

    # Per-shard quotas: ``shard``, ``source``, ``first_block``, ``n_blocks`` and the block size ``block_words``.
    quotas: DataFrame
    # Document spans that fill the quotas: ``shard``, ``source``, ``doc_id``, ``first_word`` (0-based) and ``n_words``.
    spans: DataFrame
    # One row per input row: ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled).
    documents: DataFrame


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_words: int = 1 << 24,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs_df``, divided among the sources by ``weights``.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned round-robin to
    the sources sorted by name, nulls last. Each target is capped at ``max_repeats`` times the source's size, and
    the excess is redistributed to the other sources by weight. The block size is reduced below ``block_words`` if
    the smallest target would span fewer than ``MIN_BLOCKS_PER_SOURCE`` blocks. Ties between quotients go to the
    source that sorts first by name.

    A null source is treated like any other source. Null or empty texts have size 0 and are never sampled.
    Duplicate rows and rows with a null ID each count as a separate document. The plan is deterministic for a given
    input and seed, regardless of partitioning.
    """
    word_count = count_matches(text_or_empty(), WORD)
    doc_sizes_df = materialize(
        docs_df.select(
            document_key(docs_df).alias("key"), "source", word_count.alias("size")
        )
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = materialize(
        _with_block_sizes(
            _with_source_targets(source_sizes_df, weights, budget, max_repeats),
            block_words,
            shard_words,
        )
    )
    quotas_df = materialize(_compute_shard_quotas(sources_df))

    sort_keys = [F.xxhash64(F.lit(seed), "key"), "key"]
    offsets_df = with_window_columns(
        doc_sizes_df,
        ["source"],
        sort_keys,
        position=position(),
        end=running_sum(F.col("size")),
    )
    offsets_df = join_lookup(
        materialize(offsets_df), sources_df, ["source"], ["position"]
    )
    spans_df = _assign_document_spans(offsets_df, quotas_df, max_repeats, seed)
    sampled_counts_df = spans_df.groupBy("source", "position").agg(
        F.sum("n_words").alias("taken")
    )
    doc_stats_df = join_null_safe(
        offsets_df, sampled_counts_df, ["source", "position"], "left"
    ).fillna({"taken": 0})
    return MixPlan(
        quotas_df.drop("bin_words"),
        spans_df.drop("position"),
        doc_stats_df.select("key", "source", "size", "source_size", "target", "taken"),
    )


def mix_documents(docs_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row of ``docs_df`` as many times as ``plan`` samples it, preserving all columns.

    Texts are never truncated: partially sampled documents at either end of a source's range are rounded to a whole
    number of copies. Copies are divided evenly among rows with the same ID, text and source.
    """
    n_copies = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    copies_df = (
        plan.documents.groupBy("key", "source")
        .agg(n_copies.alias("n_copies"))
        .filter(F.col("n_copies") > 0)
    )
    keyed_df = docs_df.select(
        document_key(docs_df).alias("key"), "source", F.struct("*").alias("row")
    )
    return join_null_safe(keyed_df, copies_df, ["key", "source"]).select(
        F.inline(F.array_repeat("row", F.col("n_copies")))
    )


def _with_source_targets(
    source_sizes_df: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a shared level, limited to its cap.

    Sources reach their caps in ascending order of cap / weight. Each source yields a candidate level by assuming
    that all earlier sources are capped. A wrong assumption underestimates the level, so the maximum is correct.
    """
    weight = F.col("weight")
    cap = max_repeats * F.col("source_size")
    cap_ratio_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    capped_words = F.coalesce(
        F.sum(cap).over(cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(F.try_divide(cap, weight).desc_nulls_first(), F.desc("source"))
    )
    return (
        source_sizes_df.withColumn("weight", _source_weight(weights))
        .withColumn(
            "level",
            F.try_divide(
                budget * _aggregate_over_sources(F.sum("source_size")) - capped_words,
                uncapped_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(
                cap,
                weight
                * F.coalesce(_aggregate_over_sources(F.max("level")), F.lit(0.0)),
            ),
        )
        .select("source", "source_size", "target")
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def _with_block_sizes(
    sources_df: DataFrame, block_words: int, shard_words: int
) -> DataFrame:
    """Add the block, shard and total mix sizes, and each source's approximate word count per shard."""
    target = F.col("target")
    block_size = F.col("block_words")
    max_block_size = F.floor(
        _aggregate_over_sources(F.min(F.when(target > 0, target)))
        / MIN_BLOCKS_PER_SOURCE
    )
    return sources_df.withColumns(
        {
            "block_words": F.greatest(
                F.lit(1), F.least(F.lit(block_words), max_block_size)
            ),
            "share": F.try_divide(target, _aggregate_over_sources(F.sum(target))),
            "n_sources": _aggregate_over_sources(F.count_if(target > 0)),
        }
    ).withColumns(
        {
            "mix_blocks": F.round(
                _aggregate_over_sources(F.sum(target)) / block_size
            ).cast("bigint"),
            "shard_blocks": F.ceil(shard_words / block_size),
            "bin_words": F.greatest(block_size, F.ceil(F.col("share") * shard_words)),
        }
    )


def _compute_shard_quotas(sources_df: DataFrame) -> DataFrame:
    """Compute per-shard quotas as differences between the cumulative block allocations at shard boundaries.

    Out of ``h`` blocks, a source receives ``round(share * x)`` for some ``x`` within ``n_sources / 2`` of ``h``.
    Only quotients within those bounds are ranked, so the cost scales with shards and sources rather than blocks.
    """
    total_blocks = F.least(F.col("border") * F.col("shard_blocks"), "mix_blocks")
    margin = F.col("n_sources") / 2 + 1
    min_blocks = F.floor(
        F.col("share") * F.greatest(total_blocks - margin, F.lit(0)) + 0.5
    )
    max_blocks = F.floor(F.col("share") * (total_blocks + margin) + 0.5)
    boundary_window = Window.partitionBy("border")
    n_remaining = total_blocks - F.sum(
        F.when(F.col("seat") == min_blocks, min_blocks)
    ).over(boundary_window)
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    is_allocated = (
        F.row_number().over(
            boundary_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
        )
        <= n_remaining
    )
    source_cols = ["source", "block_words", "bin_words"]
    return (
        sources_df.filter(F.col("target") > 0)
        .repartition("source")
        .withColumn(
            "border",
            F.explode(
                F.sequence(
                    F.lit(0), F.ceil(F.col("mix_blocks") / F.col("shard_blocks"))
                )
            ),
        )
        .withColumn("seat", F.explode(F.sequence(min_blocks, max_blocks)))
        .withColumn("is_won", is_allocated)
        .groupBy("border", *source_cols)
        .agg((F.min("seat") + F.count_if("is_won")).alias("so_far"))
        .withColumn("shard", F.explode(F.array(F.col("border") - 1, "border")))
        .groupBy("shard", *source_cols)
        .agg(
            F.min("so_far").alias("first_block"),
            (F.max("so_far") - F.min("so_far")).alias("n_blocks"),
        )
        .filter(F.col("n_blocks") > 0)
    )


def _assign_document_spans(
    offsets_df: DataFrame, quotas_df: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    """Range join documents to quotas on word offsets within each source, using bins of roughly one shard."""
    source_size = F.col("source_size")
    block_size = F.col("block_words")
    start_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.ceil(source_size / block_size))
        * block_size
    )
    # Round -1 covers the remainder of the document that straddles the start offset.
    doc_start = (
        F.pmod(F.col("end") - F.col("size") - start_offset, source_size)
        + F.col("round") * source_size
    )
    doc_ranges_df = (
        offsets_df.filter(F.col("size") > 0)
        .withColumn(
            "round",
            F.explode(F.sequence(F.lit(-1), F.ceil(F.col("target") / source_size))),
        )
        .withColumn("start", doc_start)
        .transform(
            _explode_range_bins,
            F.greatest("start", F.lit(0)),
            F.least(doc_start + F.col("size"), max_repeats * source_size),
        )
    )
    quota_ranges_df = _explode_range_bins(
        quotas_df,
        F.col("first_block") * block_size,
        (F.col("first_block") + F.col("n_blocks")) * block_size,
    )
    quota_ranges_df = quota_ranges_df.select(
        "shard", "source", "bin", F.struct("low", "high").alias("quota")
    )
    low = F.greatest("low", "quota.low")
    high = F.least("high", "quota.high")
    overlap_cols = [
        (low - F.col("start")).alias("first_word"),
        (high - low).alias("n_words"),
    ]
    return (
        join_lookup(doc_ranges_df, quota_ranges_df, ["source", "bin"], ["position"])
        .filter((low < high) & (_bin_index(low) == F.col("bin")))
        .select("shard", "source", "position", "key.doc_id", *overlap_cols)
    )


def _explode_range_bins(rows: DataFrame, low: Column, high: Column) -> DataFrame:
    """Explode each row into one row per ``bin`` that overlaps its half-open range ``[low, high)``."""
    ranges_df = rows.withColumns({"low": low, "high": high}).filter(
        F.col("low") < F.col("high")
    )
    return ranges_df.withColumn(
        "bin",
        F.explode(F.sequence(_bin_index(F.col("low")), _bin_index(F.col("high") - 1))),
    )


def _bin_index(word_offset: Column) -> Column:
    return F.call_function("div", word_offset, F.col("bin_words"))


def _aggregate_over_sources(agg_expr: Column) -> Column:
    """Evaluate ``agg_expr`` over an unpartitioned window on the table with one row per source."""
    return agg_expr.over(Window.partitionBy())
