"""Detect benchmark items in training texts, allowing for word substitutions, insertions and deletions.

An alignment scores ``MATCH`` for its first word. Any further gain comes from a skip-bigram (column ``pair``): two
matched words separated by at most one word in both the item and the text. Each item's bigrams are counted across the
corpus, and the most frequent are pruned as long as they cannot reach the leak threshold on their own. The rest are
seeds, used as join keys between items and passages. Word-level Smith-Waterman alignment then scores each passage whose
seeds could supply the remaining gain, so the result is the same as aligning every item with every text. Case,
punctuation and whitespace are ignored throughout.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotmill.functions.batches import split_into_blocks, limit_arrow_batch_size
from ballotmill.llm.blocks import (
    Words,
    to_binary_array,
    lowercase_with_alnum_mask,
    parent_indices,
    mix64,
)
from ballotmill.llm.key_filter import KeyFilter
from ballotmill.llm.texts import (
    select_keyed_texts,
    text_or_empty,
    join_texts,
    drop_documents_by_key,
)
from ballotmill.operators.joins import join_lookup, join_skewed
from ballotmill.operators.reuse import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Maximum score gain from a matched word, keyed by its distance from the previous matched word.
_GAIN_BY_DISTANCE = {1: MATCH, 2: MATCH + max(MISMATCH, GAP)}
# Exclusive upper bound on the text span of a positive-scoring alignment, as a multiple of the item's word count.
_MAX_SPAN_FACTOR = 1 - MATCH // GAP
_PASSAGE_CACHE_SIZE = 1024

_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_WIDE_PUNCTUATION = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"

_ALIGNMENT = pa.struct(
    [
        (name, pa.int64())
        for name in ("item_id", "item_words", "score", "first_word", "n_words")
    ]
)


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection thresholds. Scores are expressed in words: an exact match of ``n`` words scores ``n``."""

    # Shorter items are ignored because their matches are indistinguishable from chance.
    min_item_words: int = 3
    # Bigrams that occur at most this often are always seeds. Affects performance only, never the result.
    rare_count: int = 100
    # A leak must score this fraction of the item's word count, and at least ``min_words`` unless it is a full match.
    min_similarity: float = 0.5
    min_words: int = 8
    # A score of this many words is always a leak, regardless of item length.
    sure_words: int = 13

    def __post_init__(self) -> None:
        if min(self.min_item_words, self.min_words, self.sure_words) < 2:
            raise ValueError("a leak takes at least two words")

    def least_score(self, item_words: Column) -> Column:
        """Return the minimum alignment score that counts as a leak."""
        required_words = F.greatest(
            self.min_similarity * item_words, F.lit(self.min_words)
        )
        return F.ceil(
            MATCH * F.least(required_words, item_words, F.lit(self.sure_words))
        )

    def is_met(self, score: Column, item_words: Column) -> Column:
        """Return whether an alignment score meets the leak threshold."""
        return score >= self.least_score(item_words)


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the best-matching passage for each document ``key`` and leaked benchmark item.

    ``items`` must have ``item_id`` and ``text``. The result has ``item_id``, the alignment's ``score`` and
    ``similarity`` (0 to 1), and the passage's ``first_word`` and ``n_words``. Ties go to the earliest passage.
    Null and empty texts on either side never match. Duplicate rows count once, and ids may be null.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs)
    prepared_items = materialize(_prepare_items(items, criteria.min_item_words))
    bigrams = materialize(_extract_item_bigrams(prepared_items))
    seeds = materialize(
        _select_seeds(
            bigrams, _count_bigrams(texts, KeyFilter.of(bigrams, "pair")), criteria
        )
    )
    seed_hits = materialize(
        _find_bigram_occurrences(texts, KeyFilter.of(seeds, "pair"))
    )

    candidate_positions = materialize(
        _select_candidates(join_lookup(seed_hits, seeds, ["pair"], ["key"]))
    )
    candidate_items = join_skewed(
        candidate_positions, prepared_items.drop("text"), ["item_no"], ["key"]
    )
    candidates = candidate_items.groupBy("key").agg(
        F.collect_list(F.struct("item_id", "words", "word_nos")).alias("items")
    )

    align_udf = F.arrow_udf(
        _align_candidates,
        f"array<struct<{', '.join(f'{name}: bigint' for name in _ALIGNMENT.names)}>>",
    )
    alignments = join_texts(materialize(candidates), texts).select(
        "key", F.inline(align_udf("text", "items"))
    )
    leaks = alignments.filter(criteria.is_met(F.col("score"), F.col("item_words")))
    return materialize(
        leaks.withColumn(
            "similarity", F.col("score") / MATCH / F.col("item_words")
        ).drop("item_words")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count and most similar leak (nulls if none).

    Ties in similarity go to the smallest ``item_id``.
    """
    leak = F.struct(
        (-F.col("similarity")).alias("rank"),
        "item_id",
        "similarity",
        "first_word",
        "n_words",
    )
    top_leaks = (
        find_leaks(docs, items, criteria)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.min(leak).alias("leak"))
    )
    flagged = (
        select_keyed_texts(docs)
        .select("key")
        .join(top_leaks, "key", "left")
        .fillna({"n_items": 0})
    )
    return flagged.select(
        "key.doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "leak.*"
    ).drop("rank")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a leaked benchmark item, preserving all columns."""
    return drop_documents_by_key(docs, find_leaks(docs, items, criteria))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end positions in ``passage``.

    Only one row of the scoring matrix is kept. Each cell packs its score into the high 32 bits and its start
    position into the low 32 bits.
    """
    score_scale = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = GAP * score_scale * initial_row
    row = initial_row
    best = (0, 0, 0)
    for word in item:
        cells = np.maximum(initial_row, row + GAP * score_scale)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == word, MATCH * score_scale, MISMATCH * score_scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int((row >> 32).argmax())
        if row[end] >> 32 > best[0]:
            best = (*divmod(int(row[end]), score_scale), end)
    return best


def _split_words(texts: pa.Array) -> Words:
    """Tokenise texts into alphanumeric runs. In scripts written without spaces, each character is a word."""
    spaced_texts = pc.replace_substring_regex(
        texts, f"({_UNSPACED_LETTER})|{_WIDE_PUNCTUATION}", r" \1 "
    )
    return Words.runs(*lowercase_with_alnum_mask(spaced_texts))


def _iter_skip_bigrams(
    texts: pa.Array, bigram_filter: KeyFilter | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each distance, yield the rows, hashes, word positions and gains of bigrams that pass ``bigram_filter``."""
    words = _split_words(texts)
    hashes = words.hashes()
    rows = parent_indices(words.offsets)
    mixed_hashes = mix64(hashes)
    for distance, gain in _GAIN_BY_DISTANCE.items():
        bigrams = (mixed_hashes[:-distance] + hashes[distance:]).view(np.int64)
        indices = (
            bigram_filter.passing(bigrams) if bigram_filter else np.arange(len(bigrams))
        )
        indices = indices[rows[indices] == rows[indices + distance]]
        yield rows[indices], bigrams[indices], indices - words.offsets[
            rows[indices]
        ], np.full(len(indices), gain)


def _prepare_items(items: DataFrame, min_item_words: int) -> DataFrame:
    """Deduplicate items, drop those that are too short, and add hashed ``words`` and a surrogate key ``item_no``."""

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            words = _split_words(block["text"])
            tokenised = block.append_column(
                "words", to_binary_array(words.hashes(), words.offsets)
            )
            yield tokenised.filter(np.diff(words.offsets) >= min_item_words)

    distinct_items = items.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    prepared_items = distinct_items.mapInArrow(
        tokenise_batches, "item_id bigint, text string, words binary"
    )
    return prepared_items.withColumn("item_no", F.monotonically_increasing_id())


def _extract_item_bigrams(prepared_items: DataFrame) -> DataFrame:
    """Return each item's distinct bigrams with the maximum and total gain across their occurrences."""
    key = F.struct(
        "item_no", (F.length("words") / 8).cast("bigint").alias("item_words")
    )
    bigrams = _find_bigram_occurrences(
        prepared_items.select(key.alias("key"), "text")
    ).groupBy("key.item_no", "key.item_words", "pair")
    return bigrams.agg(
        F.max("gain").alias("best_gain"), F.sum("gain").alias("whole_gain")
    )


def _find_bigram_occurrences(
    texts: DataFrame, bigram_filter: KeyFilter | None = None
) -> DataFrame:
    """Return the position and gain of each bigram occurrence, optionally prefiltered by ``bigram_filter``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            for rows, *columns in _iter_skip_bigrams(block["text"], bigram_filter):
                yield pa.record_batch(
                    [block["key"].take(rows), *columns],
                    ["key", "pair", "word_no", "gain"],
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        search_batches, f"key {key_type}, pair bigint, word_no bigint, gain bigint"
    )


def _count_bigrams(texts: DataFrame, bigram_filter: KeyFilter) -> DataFrame:
    """Count occurrences of each bigram that passes ``bigram_filter``, which may admit false positives."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text"):
            for _, bigrams, *_ in _iter_skip_bigrams(block["text"], bigram_filter):
                yield pa.record_batch(
                    list(np.unique(bigrams, return_counts=True)), ["pair", "count"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_per_block, "pair bigint, count bigint"
    )
    return partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))


def _select_seeds(
    bigrams: DataFrame, corpus_counts: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Select each item's seed bigrams and the gain ``needed`` from them, assuming all its pruned bigrams match.

    Pruned bigrams account for at most half the required gain, so a few chance hits do not trigger an alignment.
    """
    item_window = Window.partitionBy("item_no")
    required_gain = criteria.least_score(F.col("item_words")) - MATCH
    cumulative_gain = F.sum("whole_gain").over(
        item_window.orderBy(F.desc("count"), "pair")
    )
    is_pruned = (F.col("count") > criteria.rare_count) & (
        2 * cumulative_gain <= required_gain
    )
    return (
        bigrams.join(corpus_counts, "pair")
        .withColumn("spared", F.when(is_pruned, F.col("whole_gain")).otherwise(0))
        .withColumn(
            "needed", (required_gain - F.sum("spared").over(item_window)).cast("int")
        )
        .filter(F.col("spared") == 0)
        .select("pair", "item_no", "item_words", "best_gain", "needed")
    )


def _select_candidates(seed_hits: DataFrame) -> DataFrame:
    """For each text and item, return the seed positions (``word_nos``) that start a span with enough potential gain."""
    # Each word position has MATCH numbered points, and a hit covers one point per unit of potential gain.
    first_point = MATCH * F.col("word_no")
    points = seed_hits.withColumn(
        "point",
        F.explode(
            F.sequence(first_point, first_point + F.least("gain", "best_gain") - 1)
        ),
    )

    def has_required_gain(point: Column, index: Column) -> Column:
        return F.get(
            "points", index + F.col("needed") - 1
        ) - point < MATCH * _MAX_SPAN_FACTOR * F.col("item_words")

    seed_positions = F.transform(
        F.filter("points", has_required_gain), lambda point: F.floor(point / MATCH)
    )
    return (
        points.groupBy("key", "item_no", "item_words", "needed")
        .agg(F.sort_array(F.collect_set("point")).alias("points"))
        .select("key", "item_no", F.array_distinct(seed_positions).alias("word_nos"))
        .filter(F.size("word_nos") > 0)
    )


def _align_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
    """Return the best alignment of each candidate item in each text, caching results for duplicate passages."""

    @lru_cache(_PASSAGE_CACHE_SIZE)
    def align(item: bytes, passage: bytes) -> tuple[int, int, int]:
        return smith_waterman(
            np.frombuffer(item, np.uint64), np.frombuffer(passage, np.uint64)
        )

    tokenised_blocks = map(_split_words, split_into_blocks([texts]))
    documents = (
        document
        for words in tokenised_blocks
        for document in np.split(words.hashes(), words.offsets[1:-1])
    )
    alignments = [
        [_find_best_passage(align, words, **item) for item in items.as_py()]
        for words, items in zip(documents, candidates)
    ]
    return pa.array(alignments, pa.list_(_ALIGNMENT))


def _find_best_passage(
    align: Callable,
    text: np.ndarray,
    item_id: int | None,
    words: bytes,
    word_nos: list[int],
) -> tuple:
    """Return the item's best alignment around its seeds, searching the widest span that can have a positive score."""
    item = np.frombuffer(words, np.uint64)
    max_span = len(item) * _MAX_SPAN_FACTOR
    best = (0, 0, 0)
    for seed_cluster in np.split(
        word_nos, np.flatnonzero(np.diff(word_nos) > 2 * max_span) + 1
    ):
        window_start = max(int(seed_cluster[0]) - max_span, 0)
        score, start, end = align(
            words, text[window_start : seed_cluster[-1] + max_span].tobytes()
        )
        if score > best[0]:
            best = (score, window_start + start, end - start)
    return item_id, len(item), *best
