"""Test URL filter rules against reference implementations. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa

from starbasket.llm import jobs, jobs_sql
from starbasket.llm.digest_array import DigestArray, write_shard
from starbasket.llm.url_filter import (
    build_rule_index,
    open_rule_index,
    with_url_verdicts,
)
from tests.brute_force import create_materialized_df
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    read_records,
    run_page_sql,
    with_clashing_columns,
    write_corpus,
)

RULES_SCHEMA = "host string, path string, verdict string"
URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://org/",
        "http://.org/",
        "http://a.org./",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://É.org/é",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/12?x#y",
        "http://example.org/en/",
        "http://a.org:80/",
    ),
    *(
        "http://a.com?/de/",
        "http://a.com#/de/",
        "x?u=http://a.com/de/\n",
        "http://a.net/http://b.org/",
    ),
    "http://" + "a." * 50_000 + "com/fr/" + "b" * 100_000,
]


def test_verdicts_match_reference_sql(spark, sample_dir, tmp_path):
    urls = URLS * 2 + [page["url"] for page in read_records(sample_dir, "pages")]
    data_dir = write_corpus(
        tmp_path,
        pages=[(index % 90 or None, url, None) for index, url in enumerate(urls)],
    )
    assert_same_rows(
        jobs.url_verdicts(spark, data_dir),
        run_page_sql(jobs_sql.URL_VERDICTS, data_dir),
    )


def test_reopened_sharded_index_matches_linear_rule_scan(spark, out):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/a", "/b", "/"], k=rng.randint(0, 3)))

    def compute_expected_row(host: str, path: str) -> tuple:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            f"x://{host}{path}",
            host,
            path,
            *((best[0] + best[1], best[2]) if best else (None, "block")),
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/a/a/a", None),
        ("b", "/a/a/a", "maybe"),
    ]
    assert (
        len(
            build_rule_index(
                create_materialized_df(spark, rules + invalid_rules, RULES_SCHEMA),
                out,
                shard_bytes=2_000,
            ).files
        )
        > 2
    )
    expected = [compute_expected_row(*generate_host_and_path()) for _ in range(500)]
    pages = with_clashing_columns(
        create_materialized_df(spark, [row[:1] for row in expected], "url string")
    )
    actual = with_url_verdicts(
        pages, open_rule_index(spark, out), default="block"
    ).filter("result = 'mine'")
    assert set(rows_of(actual.select("url", "host", "path", "rule", "verdict"))) == set(
        expected
    )


def test_empty_rule_index_returns_default_verdict(spark, out):
    index = build_rule_index(create_materialized_df(spark, [], RULES_SCHEMA), out)
    pages = create_materialized_df(spark, [("http://a.org/",)], "url string")
    assert rows_of(with_url_verdicts(pages, index).select("rule", "verdict")) == [
        (None, "allow")
    ]


def test_lookup_resolves_key_collisions_by_name(tmp_path):
    entries = pa.record_batch(
        {"name": ["twin", "real", "other twin", "impostor"], "key": [7, 7, 7, -3]}
    )
    (shard_metadata,) = write_shard(f"file:{tmp_path}", [entries.sort_by("key")])
    array = DigestArray([str(tmp_path / shard_metadata["file"][0].as_py())])
    matches = array.find(pa.array(["absent", "unknown", "real"]), np.array([-3, 5, 7]))
    assert matches.select(["probe", "name"]).to_pylist() == [
        {"probe": 2, "name": "real"}
    ]
