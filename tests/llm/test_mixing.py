"""Tests that mix targets respect weights and caps, and thresholds match sort-based sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, sqrt

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, values
from triplake.llm import mixing


def compute_expected_targets(sizes, weights, budget, max_repeats):
    """Compute targets by capping sources and redistributing the excess until all fit their caps."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def assert_standard_mix(report):
    rows_by_source = defaultdict(list)
    for row in report.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = compute_expected_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2 + 0.5


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    source_names = ["b", "B", "é", "\U0001f600", "～", "", None]
    sources = rng.choices(source_names, [9, 1, 3, 2, 2, 1, 2], k=6000)
    rows = [
        (doc_id, "w " * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_df(
        spark, [*rows, (None, "no id", "b"), (-1, None, "silent")], DOCUMENT_SCHEMA
    )


def test_mixes_documents_without_sort_python_udfs_or_hash_shuffle(spark, small_data):
    report = mixing.document_mix(spark, small_data)
    assert_standard_mix(report)
    assert not any(
        node in get_physical_plan(report)
        for node in ("Sort", "Python", "hashpartitioning")
    )


def test_handles_edge_case_and_skewed_sources_without_broadcast(skewed, configure):
    configure(NO_BROADCAST_CONF)
    assert_standard_mix(mixing.plan_standard_mix(skewed).report(1.5))


def test_smaller_mixes_are_subsets_of_larger_mixes(skewed):
    shares = [0, 0.1, 0.4, 1.2, 9]
    plan = mixing.plan_mix(
        skewed, mixing.weights_by_source({"b": 3, None: 1}), shares, max_repeats=3
    )
    mixes = [
        Counter(values(plan.take(skewed, share), "doc_id", "source"))
        for share in shares
    ]
    assert all(smaller < larger for smaller, larger in zip(mixes, mixes[1:]))
    assert not mixes[0]
    weighted_df = skewed.filter("source = 'b' OR source IS NULL")
    assert mixes[-1] == dict.fromkeys(values(weighted_df, "doc_id", "source"), 3)


def test_sample_matches_report_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    plan = mixing.plan_mix(docs, sqrt("source_size"), [1.5], max_repeats=2)
    report = plan.report(1.5)
    sampled_df = plan.take(docs, 1.5)
    sizes = {
        doc_id: len((text or "").encode().split())
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert collect_by_id(report, "size") == sizes
    assert Counter(values(sampled_df, "doc_id")) == Counter(
        collect_by_id(report, "copies")
    )
    assert sampled_df.columns == docs.columns
    assert set(sampled_df.collect()) <= set(docs.collect())


def test_duplicate_rows_are_sampled_together(spark):
    docs = create_df(
        spark, [(doc_id % 50, "a b", "web") for doc_id in range(100)], DOCUMENT_SCHEMA
    )
    sampled_df = mixing.plan_mix(docs, lit(1), [0.5], max_repeats=1).take(docs, 0.5)
    assert list(Counter(values(sampled_df, "doc_id")).values()) == [2] * 25


def test_empty_input(spark):
    plan = mixing.plan_standard_mix(docs := create_documents_df(spark, []))
    assert plan.report(1.5).isEmpty() and plan.take(docs, 1.5).isEmpty()
    with pytest.raises(ValueError, match="covers the shares"):
        plan.report(1)
