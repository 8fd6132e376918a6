"""Text column expressions, and helpers for joining narrow intermediate results back to documents by key."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.operators.joins import broadcast_if_short

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_KEYS = 500_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. The slower ``translate`` is needed only for texts with non-ASCII characters."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression in ``text``."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def document_key(docs: DataFrame) -> Column:
    """Build a composite key from the document id and a hash of its text.

    The key is never null and distinguishes rows with null or duplicate ids. Rows with the same id and
    text hash are treated as the same document.
    """
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``, replacing null texts with empty strings."""
    return docs.select(document_key(docs).alias("key"), text_or_empty().alias("text"))


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto the materialised ``df`` by key. If ``df`` is small, only matching texts are shuffled."""
    keys = broadcast_if_short(df.select("key"), MAX_BROADCAST_KEYS)
    return df.join(
        texts.join(keys, "key", "left_semi").dropDuplicates(["key"]).hint("merge"),
        "key",
    )


def drop_documents_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialised ``excluded_keys``, preserving all columns of ``docs``."""
    keys = broadcast_if_short(excluded_keys.select("key"), MAX_BROADCAST_KEYS)
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")
