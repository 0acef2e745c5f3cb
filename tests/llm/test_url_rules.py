import random
import re

import duckdb
import pytest

from gustline.llm import queries
from gustline.llm.url_rules import ALLOW, BLOCK, apply_url_rules, rule_table
from tests.llm.support import create_df_with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, rows_of, sample_data_path

PAGES_SCHEMA = "page_id bigint, url string, Host string"


def brute_force_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict == BLOCK, suffix + prefix, verdict)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, ALLOW))[-2:]


def collect_verdicts(spark, urls: list[str | None], rules) -> list[tuple]:
    pages_df = create_df_with_conflicting_columns(
        spark,
        [(page_id, url, "stale") for page_id, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    verdicts_df = apply_url_rules(pages_df, rule_table(spark, rules))
    assert verdicts_df.columns == [*pages_df.columns, "path", "rule", "verdict"]
    assert "Python" not in physical_plan(verdicts_df)
    return [
        row[1:]
        for row in rows_of(
            verdicts_df.select("page_id", "host", "path", "rule", "verdict")
        )
    ]


def test_url_edge_cases_match_expected_verdicts(spark):
    cases = {
        "https://WWW.Example.org/es/5?x=/y#z": (
            "www.example.org",
            "/es/5",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/19": ("example.org", "/EN/19", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/", BLOCK),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", ALLOW),
        "http://" + "a." * 20_000 + "org/": ("a." * 20_000 + "org", "/", "org/", ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert (
        collect_verdicts(spark, [*cases] * 2, queries.URL_RULES)
        == [*cases.values()] * 2
    )


def test_nested_rules_match_brute_force_across_partitions(spark, as_if_huge):
    rng = random.Random(10)

    def make_random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(
                ["a", "ab", "a-b", "é", "😀"],
                [5, 2, 1, 1, 1],
                k=rng.randint(1, max_labels),
            )
        )

    def make_random_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("x/y😀", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (rng.choice([ALLOW, BLOCK]), make_random_host(3), make_random_path(4))
        for _ in range(150)
    ]
    urls = [f"http://{make_random_host(4)}{make_random_path(6)}" for _ in range(1500)]
    assert collect_verdicts(spark, urls, rules) == [
        brute_force_verdict(url, rules) for url in urls
    ]


@pytest.mark.parametrize(
    ("rules", "outcome"),
    [
        ([], (None, ALLOW)),
        (
            [(BLOCK, "ORG", None), (ALLOW, None, "/long"), (None, "a.org", "/")],
            ("org", BLOCK),
        ),
    ],
)
def test_handles_empty_rules_and_null_rule_fields(spark, rules, outcome):
    assert collect_verdicts(spark, ["http://a.org/long"], rules) == [
        ("a.org", "/long", *outcome)
    ]


def test_url_verdicts_match_reference_sql_on_sample_pages(spark):
    data_dir = sample_data_path("sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, data_dir).collect(), expected)
