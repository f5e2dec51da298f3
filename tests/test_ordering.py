"""Tests for running maxima, percentiles and sampling against in-memory reference results."""

import math
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.types import DoubleType, LongType, StringType

from tests.support import read_lake_as_pandas, table, values
from triplake.operators.ordering import exact_percentiles, with_running_max
from triplake.operators.sampling import stratified_sample
from triplake.plans.extracts import stratified_working_set
from triplake.schema import STORED_COLUMNS, build_schema
from triplake.sources.tables import read_table

MEASUREMENT_SCHEMA = build_schema(name=StringType(), value=DoubleType())


def create_measurements_df(spark, groups):
    rows = [
        {"name": name, "value": value}
        for name, group in groups.items()
        for value in group
    ]
    return table(spark, rows, MEASUREMENT_SCHEMA)


def test_percentiles_are_exact(spark):
    rng = Random(1)
    groups = {
        "one": [4.5],
        "far apart": [1e-300, 1e300],
        "close together": [10 + n * 1e-12 for n in range(300)],
        "repeats": [rng.choice([2.5, 2.5, 2.5, 7.0, 52.0]) for _ in range(500)],
        "spread": [rng.lognormvariate(2, 1) for _ in range(1_001)],
    }
    quantiles = {"low": 0.0, "quarter": 0.25, "half": 0.5, "most": 0.99, "high": 1.0}
    rows = exact_percentiles(
        create_measurements_df(spark, groups), ["name"], "value", quantiles
    ).collect()
    assert len(rows) == len(groups)
    for name, size, *percentiles in rows:
        assert size == len(groups[name])
        assert percentiles == pytest.approx(
            np.quantile(groups[name], [*quantiles.values()]), 1e-14
        )


def test_running_max_propagates_across_sort_key_gaps(spark):
    rng = Random(2)
    spans = [2**bits for bits in (4, 23, 44, 63) for _ in range(100)]
    serials = sorted({rng.randrange(-span, span) for span in spans})
    levels = [position + rng.gauss(0, 20) for position in range(len(serials))]
    rows = [
        {"serial": serial, "level": level} for serial, level in zip(serials, levels)
    ]
    readings_df = table(
        spark, rows, build_schema(serial=LongType(), level=DoubleType())
    )
    result_df = with_running_max(readings_df, "serial", "level", "top")
    assert values(result_df, "serial", "top") == list(
        zip(serials, accumulate(levels, max))
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    groups = {"a": map(float, range(100)), "b": [None, math.nan], "c": [1.0] * 15}
    df = create_measurements_df(spark, groups)

    def collect_sample(source_df, seed):
        sample_df = stratified_sample(source_df, ["name"], 0.07, seed, "size")
        return sorted(map(str, sample_df.collect())), values(sample_df, "name", "size")

    sampled_rows, strata = collect_sample(df, seed=1)
    assert strata == [("a", 100)] * 7 + [("b", 2)] + [("c", 15)] * 2
    assert collect_sample(df.repartition(3), seed=1)[0] == sampled_rows
    assert collect_sample(df, seed=2)[0] != sampled_rows


def test_sample_is_unchanged_when_candidate_set_is_too_small(spark, monkeypatch):
    df = create_measurements_df(
        spark, {name: map(float, range(200)) for name in "abcdefgh"}
    )
    expected = values(stratified_sample(df, ["name"], 0.1, 0, "size"), "name", "value")
    monkeypatch.setattr("triplake.operators.sampling.SHORTLIST_MARGIN", 0.0)
    assert (
        values(stratified_sample(df, ["name"], 0.1, 0, "size"), "name", "value")
        == expected
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = create_measurements_df(
        spark, {"a": [-1.0] * 25_000 + [*map(float, range(50_000))]}
    )
    value_counts = Counter(
        values(stratified_sample(df, ["name"], 0.04, 0, "size"), "value")
    )
    assert value_counts.total() == 3_000
    assert value_counts.pop(-1.0) == pytest.approx(1_000, abs=100)
    assert set(value_counts.values()) == {1}


def test_working_set_samples_one_percent_of_each_month(spark, medium_data):
    month_counts = (
        read_lake_as_pandas(medium_data)
        .pickup_datetime.dt.to_period("M")
        .value_counts()
    )
    expected = {
        (month.start_time.date(), n): math.ceil(n / 100)
        for month, n in month_counts.items()
    }
    sample_df = stratified_working_set(spark, medium_data)
    assert Counter(values(sample_df, "month_start", "month_trips")) == expected
    lake_df = read_table(spark, medium_data, "lake_trips").select(*STORED_COLUMNS)
    assert sample_df.select(*STORED_COLUMNS).exceptAll(lake_df).isEmpty()
