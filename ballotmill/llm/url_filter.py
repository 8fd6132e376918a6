"""URL allowlists and blocklists, matched by hashes of host suffixes and path prefixes.

Each URL is expanded into every expression that a rule could match. The expressions go through two equi-joins:
first on the rules' four-byte hash prefixes, which are small enough to broadcast even for millions of rules,
and then, for the few remaining candidates, on the full digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.llm.texts import ascii_lower
from ballotmill.operators.joins import join_lookup, join_null_safe
from ballotmill.operators.reuse import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
MAX_BROADCAST_PREFIXES = 2_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PAGE_KEY = ["page_id", "host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains, case-insensitively,
    if its path is a prefix of the URL's path. The longest rule wins; ties go to block rules, then to the
    longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate rows and null
    IDs are processed like any other. A rule with a null path matches every path. Rules without a host, or with
    a verdict other than allow or block, are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    hashed_rules = materialize(_hash_rules(rules))
    exprs = _expand_url_expressions(urls, hashed_rules)
    candidates = join_lookup(
        exprs,
        hashed_rules.select("prefix"),
        ["prefix"],
        _PAGE_KEY,
        "left_semi",
        MAX_BROADCAST_PREFIXES,
    )
    matches = join_lookup(
        candidates, hashed_rules.select("digest", "precedence"), ["digest"], _PAGE_KEY
    )
    best_rules = matches.groupBy(*_PAGE_KEY).agg(F.max("precedence").alias("best"))
    verdict = F.coalesce("best.verdict", F.lit(default))
    return join_null_safe(urls, best_rules, _PAGE_KEY, "left").select(
        *_PAGE_KEY, "best.rule", verdict.alias("verdict")
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, adding their hashes and a sortable ``precedence`` struct."""
    host, path = F.col("host"), F.col("path")
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule),
        F.col("verdict") == BLOCK,
        F.length(host),
        rule.alias("rule"),
        "verdict",
    )
    return (
        rules.select(
            ascii_lower(host).alias("host"),
            F.coalesce(path, F.lit("")).alias("path"),
            "verdict",
        )
        .filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("precedence"))
        .transform(_with_hashes, host, path)
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL by host suffix and path prefix, using only the depths and lengths found in the rules."""
    rule_sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    depths, lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in rule_sizes
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    return (
        urls.withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("length", F.explode(lengths))
        .filter(F.col("length") <= F.length("path"))
        .transform(_with_hashes, F.col("suffix"), F.left("path", "length"))
        .select(*_PAGE_KEY, "prefix", "digest")
    )


def _with_hashes(rows: DataFrame, host: Column, path: Column) -> DataFrame:
    # A URL's host and path never contain "#", so distinct pairs never concatenate to the same string.
    digest = F.unhex(F.sha2(F.concat_ws("#", host, path), 256))
    prefix = F.conv(F.hex(F.substring("digest", 1, PREFIX_BYTES)), 16, 10).cast(
        "bigint"
    )
    return rows.withColumn("digest", digest).withColumn("prefix", prefix)
