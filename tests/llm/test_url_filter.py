"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybook.llm import queries
from tallybook.llm.starter_urls import generate_starter_urls
from tallybook.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.corpus import table
from tests.support import values


def make_pages_df(spark, rows):
    return table(spark, {"page_id": pa.int64(), "url": pa.string()}, rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_starter_urls(spark))


def test_applies_longest_matching_rule_with_model_fallback(spark, model):
    cases = {
        "http://A.Example.NET/en/X?q": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#x": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/a://b\n": (
            "example.com",
            "/de/a://b\n",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://library.net?to=/": ("library.net", "", None, "allow"),
        "http://museum.net:80/": ("museum.net:80", "/", None, "allow"),
        "http://bigpoker-casino7.test/": ("bigpoker-casino7.test", "/", None, "block"),
        "http://news.test/buy-viagra-pills": (
            "news.test",
            "/buy-viagra-pills",
            None,
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(cases)), model, queries.URL_RULES
    )
    assert [row[1:5] for row in values(classified_df)] == list(cases.values())


def test_model_accuracy_on_holdout_urls(spark, model):
    holdout_df = generate_starter_urls(spark, seed=1).withColumnRenamed(
        "blocked", "page_id"
    )
    is_correct = (F.col("verdict") == "block") == F.col("page_id")
    assert (
        classify_urls(holdout_df, model).agg(F.avg(is_correct.cast("int"))).first()[0]
        > 0.97
    )


def test_edge_case_inputs(spark, model):
    rows = [
        (None, "http://a.test/"),
        (None, "http://a.test/"),
        (1, "http://a.test/" + "é" * 200_000),
    ]
    rules = [Rule("allow", "a.test"), Rule("block", "a.test")]
    classified_df = classify_urls(make_pages_df(spark, rows), model, rules)
    assert values(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (None, "block"),
        (None, "block"),
    ]
    assert classify_urls(make_pages_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="both blocked and allowed"):
        train_url_model(generate_starter_urls(spark).filter("blocked"))
