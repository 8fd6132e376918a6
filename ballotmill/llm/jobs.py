"""Jobs that run each operator with its production settings on a full table from a source folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.llm.decontamination import flag_contaminated
from ballotmill.llm.jaccard_join import find_near_duplicate_groups
from ballotmill.llm.language_id import identify_languages, train_language_model
from ballotmill.llm.line_dedup import drop_common_lines
from ballotmill.llm.mixing import plan_mix
from ballotmill.llm.quality import score_quality
from ballotmill.llm.token_counts import count_tokens, read_vocabulary
from ballotmill.llm.token_files import read_token_index, write_tokens
from ballotmill.llm.toxicity import score_toxicity, train_toxicity_model
from ballotmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ballotmill.sources.folders import resolve_output_folder
from ballotmill.sources.tables import read_raw_table, create_small_table

# URL rules as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
SOURCE_WEIGHTS = (5, 2, 1)
ID_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_VOCABULARY = "piece_bpe_32k.model"


def line_dedup(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Remove lines that appear in at least ten documents and return a hash of each document's remaining text."""
    deduped_df = drop_common_lines(
        read_raw_table(spark, source, "documents"), min_docs=10, out=out
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document."""
    vocabulary = read_vocabulary(_tokenizer_file(tokenizer_dir, PIECE_VOCABULARY))
    return count_tokens(read_raw_table(spark, source, "documents"), vocabulary)


def token_files(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, then read back each document's location and checksum."""
    return publish_tokens(
        read_raw_table(spark, source, "documents"), out, tokenizer_dir
    )


def publish_tokens(
    docs_df: DataFrame, out: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs_df`` to token files and return the token index read back from them."""
    folder = resolve_output_folder(docs_df.sparkSession, out, "token_files")
    write_tokens(docs_df, folder, _tokenizer_file(tokenizer_dir, ID_TOKENIZER), END_ID)
    return read_token_index(docs_df.sparkSession, folder)


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        read_raw_table(spark, source, "documents"), n=3, threshold=0.9
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict every document's language."""
    docs_df = read_raw_table(spark, source, "documents")
    is_held_out = _in_fold(4, 2)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_filter(spark: SparkSession, source: str) -> DataFrame:
    """Mark each page's URL as allowed or blocked."""
    rules_df = create_small_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_raw_table(spark, source, "pages"), rules_df)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that are short, repetitive, or outliers for their language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = score_quality(read_raw_table(spark, source, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item."""
    return flag_contaminated(
        read_raw_table(spark, source, "documents"),
        read_raw_table(spark, source, "benchmark"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Reweight the sources with a budget equal to the corpus size and return each document's sampled word count."""
    plan = plan_mix(read_raw_table(spark, source, "documents"), SOURCE_WEIGHTS)
    return plan.documents.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score every document."""
    docs_df = read_raw_table(spark, source, "documents")
    is_held_out = _in_fold(3, 1)
    model = train_toxicity_model(
        docs_df, read_raw_table(spark, source, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


JOBS = {
    job.__name__: job
    for job in (
        line_dedup,
        token_counts,
        token_files,
        jaccard_join,
        language_id,
        url_filter,
        quality_rules,
        decontamination,
        source_mix,
        toxicity,
    )
}


def _tokenizer_file(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LINE_KEY_SQL = _ASCII_LOWER_SQL.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

LINE_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (SELECT *, {_LINE_KEY_SQL} AS line_key FROM lines),
marked AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS is_dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(len(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
