"""Quality filters that adapt to each language and source, using only DataFrame operations.

Two fixed rules reject short and repetitive texts. Each remaining text is represented by a vector of five features
and is rejected as an outlier if that vector is far from the robust centre of its language and source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.llm.covariance import (
    chi_square_quantile,
    fit_robust_models,
    squared_mahalanobis_distance,
)
from ballotmill.llm.texts import WORD, count_matches, text_or_empty
from ballotmill.operators.joins import join_lookup, join_null_safe
from ballotmill.operators.reuse import materialize

SYMBOLS = "[#*$%&|<>]"

# Maps each feature expression to its tolerance: a deviation too small to count against a text.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / n_words)": 0.08,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

_GROUP_KEY = ["lang", "source"]


def score_quality(
    docs_df: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.6,
    false_positive_rate: float = 1e-5,
    min_group_size: int = 25,
) -> DataFrame:
    """Return ``compute_text_statistics`` output plus ``base_failed``, the Mahalanobis ``distance`` and a ``kept`` flag.

    The model for each language and source is fitted on the most central ``support_fraction`` of all its texts that
    pass the fixed rules. The rejection threshold is the distance that normally distributed data exceeds with
    probability ``false_positive_rate``. A source with fewer than ``min_group_size`` passing texts falls back to the
    language-level model. If the language also has too few, ``distance`` is null and the texts are kept.

    A null language or source forms its own group. Null or empty texts have no words and fail the fixed rules.
    Duplicate rows and rows with a null ID are each counted, and identical texts in a group get the same result.
    """
    is_short = F.col("n_words") < max(min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = materialize(compute_text_statistics(docs_df)).withColumn(
        "base_failed", is_short | is_repetitive
    )
    features_df = stats_df.withColumn(
        "x", F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES)))
    )
    models_df = materialize(
        _fit_group_models(
            features_df.filter(~F.col("base_failed")), support_fraction, min_group_size
        )
    )

    max_distance = chi_square_quantile(1 - false_positive_rate, len(FEATURES)) ** 0.5
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return (
        join_lookup(features_df, models_df, _GROUP_KEY, ["doc_id"], "left")
        .select(
            *stats_df.columns,
            F.round(F.sqrt(squared_mahalanobis_distance(len(FEATURES))), 6).alias(
                "distance"
            ),
        )
        .withColumn("kept", is_kept)
    )


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts computed over each full text, without a shuffle.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by word trigrams that occur more than once.
    """
    text = text_or_empty()
    tokenized_df = docs_df.select(
        "doc_id",
        *_GROUP_KEY,
        count_matches(text, SYMBOLS).alias("n_symbols"),
        count_matches(text, r"\p{Lu}").alias("n_capitals"),
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    ).withColumn("windows", _sorted_trigrams(F.col("words")))
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("windows")),
    }
    return tokenized_df.select(
        "doc_id",
        *_GROUP_KEY,
        *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items()),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigrams with their start positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))

    def build_trigram(word: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, words[start + 1], words[start + 2]).alias("text"),
            start.alias("start"),
        )

    return F.sort_array(F.transform(F.slice(words, 1, n_trigrams), build_trigram))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def get_repeated_positions(trigram: Column, prev_index: Column) -> Column:
        positions = [
            entry["start"] + offset
            for entry in (trigram, trigrams[prev_index])
            for offset in range(3)
        ]
        return F.when(
            trigram["text"] == trigrams[prev_index]["text"], F.array(positions)
        )

    next_trigrams = F.slice(trigrams, 2, F.size(trigrams))
    return F.size(
        F.array_distinct(
            F.flatten(
                F.array_compact(F.transform(next_trigrams, get_repeated_positions))
            )
        )
    )


def _fit_group_models(
    features_df: DataFrame, support_fraction: float, min_group_size: int
) -> DataFrame:
    """Fit a model per language and source, falling back to the language-level model for small groups."""
    is_source_level = F.col("is_own")
    has_enough_rows = F.col("n_rows") >= min_group_size
    exploded_df = features_df.withColumn("is_own", F.explode(F.lit([True, False])))
    exploded_df = exploded_df.select(
        "is_own", "lang", F.when(is_source_level, F.col("source")).alias("source"), "x"
    )
    models_df = fit_robust_models(
        exploded_df, ["is_own", *_GROUP_KEY], list(FEATURES.values()), support_fraction
    )
    fallback_df = models_df.filter(~is_source_level & has_enough_rows).select(
        "lang", F.col("model").alias("pooled")
    )
    selected_model = F.when(has_enough_rows, F.col("model")).otherwise(F.col("pooled"))
    return join_null_safe(
        models_df.filter(is_source_level), fallback_df, ["lang"], "left"
    ).select(*_GROUP_KEY, selected_model.alias("model"))
