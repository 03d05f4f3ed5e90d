"""Tests for URL parsing, rule matching and the regression model's accuracy on held-out URLs."""

from __future__ import annotations

import pytest

from kerbstone.llm.queries import URL_RULES, filter_urls
from kerbstone.llm.url_filter import UrlModel, UrlRules, classify_urls
from tests.comparing import assert_same_rows, values
from tests.llm.texts import prose

# Synthetic (url, host, path, rule, verdict) cases. Verdicts assume a model that allows every URL.
CASES = (
    (None, "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/x?q=/de/",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?next=http://org/fr/", "example.net", "", None, "allow"),
    ("x://net/#a/b", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("https://ÉI.org/fr/\nà 😀", "Éi.org", "/fr/\nà 😀", "org/fr/", "allow"),
    (
        "://example.com/de/" + "y" * 50_000,
        "example.com",
        "/de/" + "y" * 50_000,
        "example.com/de/",
        "block",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
)


def made_up_url(seed):
    """Generate a (url, verdict) pair. A third of seeds put a spam keyword in the host, and a third in the path."""
    site, page = prose(seed, 2).split()
    host, path = ((f"casino-{site}", page), (site, f"{page}/jackpot"), (site, page))[
        seed % 3
    ]
    return f"https://{host}.example/{path}/{seed}", (
        "allow" if seed % 3 == 2 else "block"
    )


@pytest.fixture
def pages(cluttered):
    return lambda records: cluttered("page_id bigint, url string", records)


def test_longest_matching_rule_takes_precedence(pages):
    indexed_cases = [*enumerate(CASES), (2, CASES[2]), (None, CASES[3])]
    result_df = classify_urls(
        pages([(i, case[0]) for i, case in indexed_cases]),
        URL_RULES,
        UrlModel(None, 0.0),
    )
    assert_same_rows(
        [row[:5] for row in result_df.collect()],
        [(i, *case[1:]) for i, case in indexed_cases],
    )


def test_model_classifies_held_out_urls(table, pages):
    labelled = [*map(made_up_url, range(150)), ("http://casino.example/", None)]
    model = UrlModel.fit(
        table("url string, verdict string", labelled), max_examples=120
    )
    held_out = [made_up_url(seed) for seed in range(1000, 1090)]
    verdicts = values(
        classify_urls(pages([(0, url) for url, _ in held_out]), UrlRules({}), model),
        "verdict",
    )
    assert (
        sum(actual == expected for actual, (_, expected) in zip(verdicts, held_out))
        >= 87
    )

    edge_case_rows = classify_urls(
        pages([(0, case[0]) for case in CASES]), URL_RULES, model
    ).collect()
    assert all(0 <= row.block_probability <= 1 for row in edge_case_rows)
    assert [row.verdict for row in edge_case_rows if row.rule] == [
        case[4] for case in CASES if case[3]
    ]


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], "allow"), ([("http://a/", "block")], "block")]
)
def test_model_handles_empty_or_single_class_training_data(
    table, pages, labelled, verdict
):
    model = UrlModel.fit(table("url string, verdict string", labelled))
    assert values(
        classify_urls(pages([(1, "http://b/")]), URL_RULES, model), "verdict"
    ) == [verdict]
    assert classify_urls(pages([]), URL_RULES, model).isEmpty()


def test_malformed_rule_raises_value_error():
    with pytest.raises(ValueError, match="host/path"):
        UrlRules({"example.net": "block"})


def test_job_trains_model_on_rule_verdicts(spark, sample_dir):
    results = filter_urls(spark, sample_dir).collect()
    assert all(
        (row.block_probability > 0.5) == (row.verdict == "block") for row in results
    )
    assert {row.verdict for row in results if row.rule is None} == {"allow", "block"}


def test_job_trains_on_labelled_table_and_rules_override_model(spark, table, tmp_path):
    held_out = [
        *map(made_up_url, range(1000, 1030)),
        ("https://casino-x.org/fr/jackpot", "allow"),
    ]
    pages_df = table(
        "page_id bigint, url string", [(i, url) for i, (url, _) in enumerate(held_out)]
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    table("url string, verdict string", map(made_up_url, range(150))).write.parquet(
        str(tmp_path / "labelled")
    )
    results = sorted(
        filter_urls(spark, str(tmp_path), str(tmp_path / "labelled")).collect()
    )
    assert (
        sum(row.verdict == expected for row, (_, expected) in zip(results, held_out))
        >= 30
    )
    assert (
        results[-1].rule,
        results[-1].verdict,
        results[-1].block_probability > 0.5,
    ) == ("org/fr/", "allow", True)
