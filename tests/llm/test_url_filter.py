"""Check URL rules against reference SQL and the model on unseen URLs. All URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from reelrank.llm import plans
from reelrank.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASE_URLS = [
    *(None, "", "example.org/es/", "://", "x://?a#b", "http://a.org", "http://org/"),
    *(
        "HTTP://WWW.Example.ORG/es/1?x=/y#z",
        "http://example.org/ES/",
        "http://example.org/en/12",
    ),
    *("http://notexample.org/es/", "http://example.org:80/es/", "http://É.com/de/\n/x"),
    *(
        "http://a.com?u=http://b.com/de/",
        "a?b://c.com/fr/",
        "http://a.com/de/" + "é9" * 100_000,
    ),
]


def make_pages(urls):
    return pa.table(
        {"page_id": pa.array(range(len(urls)), "int64"), "url": pa.array(urls, "str")}
    )


@pytest.fixture(scope="module")
def examples(frame_of):
    blocked_words = "casino jackpot pills poker viagra".split()
    allowed_words = "history library museum software tutorial".split()
    templates = (
        "https://{}.test/",
        "http://www.{}s.test/index",
        "https://site.test/my{}",
    )
    urls = {
        template.format(word): word in blocked_words
        for word in blocked_words + allowed_words
        for template in templates
    }
    urls |= {None: True, "http://unlabelled.test/": None}
    return frame_of(pa.table({"url": list(urls), "blocked": list(urls.values())}))


def test_rules_match_reference_sql(spark, small_dir, folder_with, examples):
    sample_urls = pq.read_table(f"{small_dir}/pages.parquet")["url"].to_pylist()
    null_id_page = make_pages(["http://a.org/"]).set_column(
        0, "page_id", pa.nulls(1, "int64")
    )
    table = pa.concat_tables(
        [
            make_pages(EDGE_CASE_URLS + sample_urls),
            make_pages(EDGE_CASE_URLS[:8]),
            null_id_page,
        ]
    )
    result = plans.url_filter(spark, folder_with(pages=table), examples)
    rule_verdicts_df = result.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_same_rows(
        rule_verdicts_df.drop("score"), run_reference_sql("url_rules", pages=table)
    )


def test_falls_back_to_model_when_no_rule_matches(examples, frame_of):
    model = train_url_model(examples)
    expected = {
        "https://luckycasinos.test/play": "block",
        "http://shop.test/buy-viagra-pills": "block",
        "https://POKER-jackpots.test/": "block",
        "https://city-libraries.test/history/1920": "allow",
        "https://docs.test/tutorials/software": "allow",
        "https://luckycasinos.test/terms": "allow",
    }
    classified_df = classify_urls(
        frame_of(make_pages(list(expected))), model, {"test/terms": "allow"}
    )
    assert [row[4] for row in collect_sorted_rows(classified_df)] == list(
        expected.values()
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert collect_sorted_rows(classify_urls(frame_of(make_pages([])), model)) == []


def test_training_converges_to_optimum(frame_of):
    """The regularized loss has zero gradient along both the intercept and the weight vector."""
    labels = np.array([True, True, False, False, False])
    reg_param = 0.01
    table = make_pages(
        [f"http://{host}.test/" for host in ("spam", "spams", "span", "news", "new")]
    )
    train_df = frame_of(table.append_column("blocked", pa.array(labels)))
    model = train_url_model(train_df, reg_param)
    scores = np.array(
        [row[-1] for row in collect_sorted_rows(classify_urls(train_df, model))]
    )
    residuals = labels - scores
    logits = np.log(scores / (1 - scores))
    assert residuals.mean() == pytest.approx(reg_param * model.weights[-1], abs=1e-3)
    assert (residuals * logits).mean() == pytest.approx(
        reg_param * sum(model.weights**2), abs=1e-3
    )


def test_empty_training_set_defaults_to_allow(examples, frame_of):
    untrained = train_url_model(examples.limit(0))
    assert collect_sorted_rows(
        classify_urls(frame_of(make_pages([None])), untrained)
    ) == [(0, "", "", None, "allow", 0.5)]
