"""Group near-duplicate documents using an exact Jaccard similarity self-join on word shingles.

Identical shingle sets are deduplicated first. ``candidates`` then uses the pigeonhole principle to find every
potentially similar pair, ``verification`` checks those pairs exactly, and the resulting links are grouped into
connected components.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.functions.batches import limit_arrow_batch_size
from ballotmill.llm.candidates import candidate_lists, describe_sets
from ballotmill.llm.segments import JaccardSimilarity
from ballotmill.llm.texts import document_key, select_keyed_texts, drop_documents_by_key
from ballotmill.llm.verification import verify_candidates
from ballotmill.operators.components import connected_components
from ballotmill.operators.joins import join_skewed
from ballotmill.operators.reuse import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_near_duplicate_groups(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (count of other similar rows).

    Words are split on ASCII whitespace and compared case-insensitively for A to Z only. Each text is represented by
    its distinct ``n``-word shingles, or by a single shingle if it has fewer than ``n`` words. Two rows are linked if
    their similarity is at least ``threshold``. ``component_id`` is the smallest id in the row's connected component,
    including its own.

    Null texts and texts with no words never match. Duplicate rows and rows with duplicate or null ids each count as
    a separate document; ``component_id`` is null only if every id in the component is null.
    """
    return _group_near_duplicates(docs, n, threshold).select(
        "key.doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per ``find_near_duplicate_groups`` component, preserving all columns."""
    count_exprs = F.count("*").alias("n_rows"), F.count_if("is_first").alias("n_kept")
    key_counts = (
        _group_near_duplicates(docs, n, threshold).groupBy("key").agg(*count_exprs)
    )
    keys_to_drop = materialize(key_counts.filter(F.col("n_kept") < F.col("n_rows")))
    retained_docs = drop_documents_by_key(docs, keys_to_drop)
    keys_to_restore = keys_to_drop.filter(F.col("n_kept") > 0)
    if keys_to_restore.isEmpty():
        return retained_docs
    keyed_rows = docs.select(
        document_key(docs).alias("key"), F.struct("*").alias("row")
    )
    return retained_docs.union(
        keyed_rows.join(keys_to_restore, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _group_near_duplicates(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    with _shuffle_cleanup(docs.sparkSession):
        return _run_similarity_join(
            select_keyed_texts(docs),
            JaccardSimilarity(n, Fraction(threshold).limit_denominator(10_000)),
        )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Each step ends in a checkpoint, so its files are never reread."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _run_similarity_join(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    shingle_sets = materialize(
        describe_sets(texts, similarity).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(
        F.col("key.doc_id").isNull().alias("has_no_id"), "key", "row_no"
    )
    digest_groups = shingle_sets.filter(F.col("size") > 0).groupBy("digest", "size")
    digest_groups = digest_groups.agg(
        F.min(sort_key).alias("rank"), F.count("*").alias("n_copies")
    )
    distinct_sets = materialize(digest_groups).withColumns(
        {"set_id": F.col("rank.row_no"), "key": F.col("rank.key")}
    )

    representatives = shingle_sets.select(
        F.col("row_no").alias("set_id"), "shared"
    ).join(distinct_sets, "set_id", "left_semi")
    shared_subsets = representatives.select("set_id", F.inline("shared"))
    posting_lists = candidate_lists(
        texts, distinct_sets.select("set_id", "key"), shared_subsets, similarity
    )
    links = verify_candidates(
        posting_lists,
        distinct_sets.select("set_id", "key", "size", "n_copies"),
        texts,
        similarity,
    )

    labelled_rows = join_skewed(
        shingle_sets.drop("shared"),
        _find_components(distinct_sets, links),
        ["digest"],
        ["row_no"],
        "left",
    )
    canonical_row = F.coalesce("first", sort_key)
    return labelled_rows.select(
        "key",
        F.col("size").alias("n_shingles"),
        canonical_row["key"]["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (canonical_row["row_no"] == F.col("row_no")).alias("is_first"),
    )


def _find_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and the component's ``first`` row for each set with an exact or near duplicate."""
    components = connected_components(
        links.select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_partners"))
    n_links = F.coalesce("n_partners", F.lit(0)) + F.col("n_copies") - 1
    linked_sets = materialize(
        distinct_sets.join(
            link_counts.join(components.toDF("set_id", "leader"), "set_id"),
            "set_id",
            "left",
        )
        .select(
            "digest",
            "rank",
            F.coalesce("leader", "set_id").alias("leader"),
            n_links.alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    canonical_rows = linked_sets.groupBy("leader").agg(F.min("rank").alias("first"))
    return join_skewed(linked_sets, canonical_rows, ["leader"], ["digest"]).select(
        "digest", "n_links", "first"
    )
