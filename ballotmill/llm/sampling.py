"""Size-limited sampling of labelled texts for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotmill.llm.texts import select_keyed_texts
from ballotmill.operators.joins import join_lookup
from ballotmill.operators.reuse import materialize

_RANDOM_RANGE = 1 << 53


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Return ``text`` and ``label`` for up to ``max_rows`` untruncated documents totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``. Sampling is seeded and balanced across labels, so rare labels
    stay represented. Null or empty texts and texts larger than a tenth of ``max_bytes`` are excluded.
    The sample does not depend on partitioning.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), "label").dropna().distinct()
    label_counts = materialize(labels.groupBy("label").count())
    # Approximate each document's random rank within its label to avoid a sort.
    approx_rank = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_RANDOM_RANGE))
        / _RANDOM_RANGE
        * F.col("count")
    )
    sampled_ids = (
        join_lookup(labels, label_counts, ["label"], ["doc_id"])
        .select("doc_id", "label", approx_rank.alias("turn"))
        .filter(F.col("turn") < 2 * max_rows)
        .orderBy("turn", "label")
        .limit(max_rows)
    )
    text_bytes = F.octet_length("text")
    texts = select_keyed_texts(docs).filter(text_bytes.between(1, max_bytes // 10))
    candidates = materialize(
        texts.join(
            F.broadcast(sampled_ids), F.col("key.doc_id") == F.col("doc_id")
        ).distinct()
    )

    sort_keys = ["turn", "label", "key"]
    sizes = (
        candidates.select(*sort_keys, text_bytes.alias("size"))
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    within_budget = sizes.withColumn(
        "used", F.sum("size").over(Window.orderBy(*sort_keys))
    ).filter(F.col("used") <= max_bytes)
    sample = (
        candidates.join(F.broadcast(within_budget), sort_keys, "left_semi")
        .select("turn", "label", "text")
        .toArrow()
    )
    return sample.sort_by(
        [(name, "ascending") for name in sample.column_names]
    ).drop_columns("turn")
