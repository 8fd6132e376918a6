import random

from ballotmill.llm import jobs, url_filter
from ballotmill.llm.url_filter import apply_url_rules
from ballotmill.sources.tables import create_small_table
from tests.llm.corpus import to_multiset, run_sql_as_multiset, documents


def collect_url_verdicts(spark, pages, rules=jobs.URL_RULES, **options):
    rules = create_small_table(spark, rules, "host string, path string, verdict string")
    return to_multiset(
        apply_url_rules(
            documents(spark, pages, "page_id bigint, url string"), rules, **options
        )
    )


def test_job_matches_reference_sql(spark, sample):
    assert to_multiset(jobs.url_filter(spark, sample)) == run_sql_as_multiset(
        jobs.URL_VERDICTS_SQL, sample
    )


def test_handles_edge_case_urls_and_rows(spark):
    long_path = "/es/" + "x/" * 200_000
    cases = [
        (
            1,
            "HTTP://WWW.Example.ORG/en/155?x=/es/",
            "www.example.org",
            "/en/155",
            "example.org/en/1",
            "block",
        ),
        (2, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (3, "http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (4, "http://example.org#/es/", "example.org", "", None, "allow"),
        (5, "x://Ä.com/de/?to=http://a.org/", "Ä.com", "/de/", "com/de/", "block"),
        (6, "example.org/es/", "", "", None, "allow"),
        (7, None, "", "", None, "allow"),
        (8, "", "", "", None, "allow"),
        (
            8,
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        *[(None, "http://com/de/", "com", "/de/", "com/de/", "block")] * 2,
    ]
    assert collect_url_verdicts(spark, [case[:2] for case in cases]) == to_multiset(
        (case[0], *case[2:]) for case in cases
    )


def test_handles_ties_and_edge_case_rules(spark):
    rules = [
        ("a.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("C", None, "allow"),
        (None, "/", "block"),
        ("d", "/", None),
    ]
    pages = [(1, "x://a.b/xy"), (2, "x://c"), (3, "x://d/")]
    assert collect_url_verdicts(
        spark, pages, rules * 2, default="block"
    ) == to_multiset(
        [
            (1, "a.b", "/xy", "b/xy", "block"),
            (2, "c", "", "c", "allow"),
            (3, "d", "/", None, "block"),
        ]
    )


def test_handles_empty_pages_or_rules(spark):
    assert not collect_url_verdicts(spark, [])
    assert collect_url_verdicts(spark, [(1, "x://a/")], []) == to_multiset(
        [(1, "a", "/", None, "allow")]
    )


def test_matches_brute_force_with_prefix_collisions_and_host_skew(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_PREFIXES", 0)
    rng = random.Random(1)

    def generate_host_path():
        labels = rng.choices("abcdef", k=rng.randint(1, 3))
        path = rng.choices("xyz/", k=rng.randint(0, 4))
        return ".".join(labels), "/" + "".join(path)

    rules = [
        (*host_path, rng.choice(["allow", "block"]))
        for host_path in sorted({generate_host_path() for _ in range(300)})
    ]
    host_paths = [generate_host_path() for _ in range(400)] + [("a.b.c", "/xyz")] * 200
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matching_rules = [
            (len(h + p), v, len(h), h + p)
            for h, p, v in host_rules
            if path.startswith(p)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        expected.append((page_id, host, path, rule, verdict))
    assert collect_url_verdicts(
        spark, enumerate(f"https://{host}{path}" for host, path in host_paths), rules
    ) == to_multiset(expected)
