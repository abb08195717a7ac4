import random

import pytest
from pyspark.sql import functions as F

from milepost.llm.url_templates import (
    TreeOptions,
    UrlRule,
    classify_urls,
    looks_like_junk,
)
from tests.llm.support import prose
from tests.support import create_df, collect_sorted_rows


def get_results_by_url(spark, rows, rules=(), **options):
    pages = create_df(spark, rows, "url string, is_bad boolean")
    result = classify_urls(pages, F.col("is_bad"), rules, TreeOptions(**options))
    return {row.url: row for row in result.collect()}


def test_templates_learned_from_noisy_labels_classify_unlabelled_urls(spark):
    rng, true_labels = random.Random(0), {}
    for n in range(1200):
        slug = prose(rng, 3).replace(" ", "-")
        language = rng.choice(["en", "de", "fr"])
        host = rng.choice(["a.example", "b.example"])
        section = rng.choice(["news", "tag"])
        url = f"https://{host}/{language}/{section}/{slug}/{n}"
        true_labels[url] = (host[0], section) == ("a", "tag")
    rows = [
        (url, true_labels[url] ^ (rng.random() < 0.1))
        for url in list(true_labels)[1::2]
    ]
    rows += [(url, None) for url in list(true_labels)[::2]]
    results = get_results_by_url(spark, rows, max_z=3)
    assert {url: row.verdict == "block" for url, row in results.items()} == true_labels
    templates = {
        row.template.split("/", 2)[2] for row in results.values() if row.host[0] == "a"
    }
    assert templates == {"news/*/{n}", "tag/*/{n}"}
    assert len({row.template for row in results.values()}) == 3


def test_purity_smoothing_prevents_blocking_on_few_labels(spark):
    rows = [(f"x://many/{n}", True) for n in range(8)] + [
        ("x://one/1", True),
        ("x://none/1", None),
    ]
    results = get_results_by_url(
        spark, rows + [(f"x://good/{n}", False) for n in range(29)]
    )
    assert [results[f"x://{host}/1"].verdict for host in ("many", "one", "none")] == [
        "block",
        "allow",
        "allow",
    ]
    assert results["x://many/1"].purity == pytest.approx((8 + 2 * 10 / 40) / (8 + 2))
    assert results["x://none/1"].purity is None


def test_masks_ids_and_segments_beyond_max_depth(spark):
    url = "x://h/item-12/123e4567-e89b-42d3-a456-426614174000/a/b/c"
    assert (
        get_results_by_url(spark, [(url, None)], max_depth=3)[url].template
        == "h/item-{n}/{id}/a/**"
    )


@pytest.mark.parametrize("depth", [8, 500])
def test_paths_with_long_common_prefix_are_classified_separately(spark, depth):
    prefix = "h" + "/a" * depth
    rows = [
        (f"x://{prefix}/{end}/{n}", end == "tag")
        for end in ("tag", "news")
        for n in range(20)
    ]
    rows += [(f"x://{prefix}", False), (f"x://{prefix}/tag/99", None)]
    assert {
        (row.template, row.verdict) for row in get_results_by_url(spark, rows).values()
    } == {
        (prefix, "allow"),
        (prefix + "/tag/{n}", "block"),
        (prefix + "/news/**", "allow"),
    }


def test_longest_matching_rule_overrides_other_rules_and_labels(spark):
    rules = [UrlRule("example", "/", True), UrlRule("a.example", "/ok", False)]
    rows = [(f"x://www.a.example/ok/{n}", True) for n in range(20)] + [
        ("x://aa.example/ok", False)
    ]
    results = get_results_by_url(spark, rows, rules).values()
    assert {(row.rule, row.verdict) for row in results} == {
        ("a.example/ok", "allow"),
        ("example/", "block"),
    }


def test_symbols_outside_tags_flag_page_as_junk(spark):
    pages = ["<a href='#'>Tea &amp; cake</a>", "<p>buy### now$$$</p>", "<br>", None]
    pages_df = create_df(spark, list(enumerate(pages)), "page_id int, html string")
    labels = collect_sorted_rows(
        pages_df.select("page_id", looks_like_junk(F.col("html")))
    )
    assert [label for _, label in labels] == [False, True, None, None]
