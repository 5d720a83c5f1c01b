import math
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, row_number, when

from fairlake.census import views
from fairlake.census.schemas import GOLD_SCHEMA, read_input
from fairlake.functions.numbers import random_sort_key
from fairlake.operators import features, sampling, strata
from fairlake.operators.strata import OrderedStrata, TooManyStrataError
from fairlake.plans import preparation
from tests.support import SMALL, assert_same_rows, create_df


def labelled(spark, *sizes):
    """Create rows with non-contiguous ids; the first ``sizes[0]`` have label 0, and so on."""
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    return create_df(
        spark, [(n * n, label) for n, label in enumerate(labels)], "id long, label long"
    )


def count_by_columns(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


@settings(max_examples=8, deadline=None, derandomize=True)
@example({-(2**63), 2**63 - 1, *range(-40, 40), *(2**n for n in range(63))}, 0.6)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=20), st.floats(0, 1))
def test_leading_rows_match_sorted_prefix_of_each_stratum(spark, keys, fraction):
    df = create_df(
        spark, [(key, key % 3 or None) for key in keys], "id long, kind long"
    )
    ordered_strata = OrderedStrata(df, ["kind"], col("id"))
    quotas = {
        stratum: round(fraction * size)
        for stratum, size in ordered_strata.sizes.items()
    }
    expected = {
        key
        for (kind,), count in quotas.items()
        for key in sorted(key for key in keys if (key % 3 or None) == kind)[:count]
    }
    assert {
        row.id for row in df.where(ordered_strata.leading(quotas)[0]).collect()
    } == expected


def test_multi_pass_cutoff_matches_window_ranking(spark, monkeypatch):
    monkeypatch.setattr(strata, "RANGE_BITS", 4)
    df = spark.range(60_000).withColumn("kind", col("id") % 7 == 0)
    sort_key = random_sort_key("id", 1, "test")
    (is_selected,) = OrderedStrata(df, ["kind"], sort_key).leading(
        {(True,): 1234, (False,): 31_415}
    )
    rank = row_number().over(Window.partitionBy("kind").orderBy(sort_key))
    expected = rank <= when(col("kind"), 1234).otherwise(31_415)
    assert (
        df.select((is_selected == expected).alias("same")).where("NOT same").isEmpty()
    )


def test_stratification_rejects_high_cardinality_columns(spark):
    with pytest.raises(TooManyStrataError):
        sampling.held_out(spark.range(1000), "id", ["id"])
    with pytest.raises(TooManyStrataError):
        sampling.balancing_weight(spark.range(1000), ["id"])


@pytest.mark.parametrize(
    "sizes, test_sizes",
    [
        ((8, 3), {0: 2, 1: 1}),
        ((1, 1), {0: 1}),
        ((2, 3), {1: 1}),
        ((15,), {0: 3}),
        ((0, 16), {1: 4}),
        ((), {}),
    ],
)
def test_split_sizes_use_largest_remainder_method(spark, sizes, test_sizes):
    df = labelled(spark, *sizes)
    test_df = df.where(sampling.held_out(df, "id", ["label"]))
    assert Counter(row.label for row in test_df.collect()) == test_sizes


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    def get_holdout_ids(df, seed):
        return count_by_columns(
            df.where(sampling.held_out(df, "id", ["label"], seed=seed)), "id"
        )

    df = labelled(spark, 300, 100)
    assert get_holdout_ids(df, 42) == get_holdout_ids(
        df.orderBy(desc("id")).repartition(5), 42
    )
    assert get_holdout_ids(df, 42) != get_holdout_ids(df, 43)


def test_census_split_has_exact_size_and_is_unbiased(spark):
    census = read_input(spark, SMALL, "census")
    splits = (
        preparation.stratified_split(spark, SMALL).join(census, "row_id").toPandas()
    )
    is_test = splits.side == "test"
    assert len(splits) == census.count() and is_test.sum() == math.ceil(len(splits) / 5)
    for _, group in is_test.groupby(splits.label):
        assert abs(group.sum() - len(group) / 5) < 1
    for group_key in (splits.row_id // 1000, splits.row_id % 5, splits.sex):
        for _, group in is_test.groupby(group_key):
            assert abs(group.sum() - len(group) / 5) <= 1 + 2 * math.sqrt(len(group))


def test_folds_are_contiguous_with_larger_folds_first(spark):
    df = labelled(spark, 12, 3).repartition(3)
    folds_df = df.withColumn(
        "fold", sampling.assign_stratified_folds(df, "id", ["label"])
    ).orderBy("id")
    assert [row.fold for row in folds_df.collect()] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        0,
        1,
        2,
    ]


def test_samples_are_nested_with_sizes_rounded_up(spark):
    df = labelled(spark, 30)
    masks = sampling.nested_sample_masks(df, "id", [0, 0.1, 0.25, 1])
    samples = [set(count_by_columns(df.where(mask), "id")) for mask in masks]
    assert list(map(len, samples)) == [0, 3, 8, 30]
    assert samples[0] < samples[1] < samples[2] < samples[3]


def test_undersampling_uniformly_retains_one_fifth_of_women(spark):
    census = read_input(spark, SMALL, "census").toPandas()
    census["kept"] = census.row_id.isin(
        preparation.undersample(spark, SMALL).toPandas().row_id
    )
    women = census[census.sex == "Female"]
    assert census[census.sex != "Female"].kept.all()
    lower_half = women[women.row_id < women.row_id.median()]
    for subset in (
        women,
        lower_half,
        *(group for _, group in women.groupby("income", dropna=False)),
    ):
        assert abs(subset.kept.sum() - len(subset) / 5) <= 1 + 2 * math.sqrt(
            len(subset)
        )


def test_undersampling_selects_each_row_independently(spark):
    def get_sampled_ids(size):
        sample = sampling.undersample(spark.range(size), "id", lit(True), 0.2)
        return {row.id for row in sample.collect()}

    assert get_sampled_ids(200) == {key for key in get_sampled_ids(900) if key < 200}


@pytest.mark.parametrize(
    "sizes, copies", [((7, 3), [2, 2, 3]), ((4, 4), [1] * 4), ((5001, 2), [2500, 2501])]
)
def test_oversampling_balances_strata(spark, sizes, copies):
    oversampled = sampling.oversample(
        labelled(spark, *sizes), "id", ["label"]
    ).toPandas()
    assert list(oversampled.columns) == ["id", "label", "copy_no"]
    assert oversampled.groupby("label").size().tolist() == [sizes[0]] * 2
    assert sorted(oversampled[oversampled.label == 1].groupby("id").size()) == copies
    for _, copy_numbers in oversampled.groupby("id").copy_no:
        assert sorted(copy_numbers) == list(range(len(copy_numbers)))


def test_oversampling_empty_input_returns_no_rows(spark):
    assert sampling.oversample(labelled(spark), "id", ["label"]).isEmpty()


def test_oversampled_census_preserves_every_record(spark, awkward_dir):
    gold = views.gold_rows(spark, awkward_dir).select(*GOLD_SCHEMA.names)
    oversampled = preparation.oversample(spark, awkward_dir)
    assert_same_rows(oversampled.drop("copy_no").distinct(), gold)
    stratum_sizes = count_by_columns(gold, "sex", "income")
    assert count_by_columns(oversampled, "sex", "income") == dict.fromkeys(
        stratum_sizes, max(stratum_sizes.values())
    )


def test_standardizing_constant_and_null_columns(spark):
    rows = [(1, 7, None), (2, 7, None), (3, None, None), (None, 7, None)]
    scaled = features.standardize(
        create_df(spark, rows, "a long, b long, c long"), ["a", "b", "c"]
    )
    a, b, c = zip(*scaled.collect())
    assert a[:3] == pytest.approx([-1.224745, 0, 1.224745]) and a[3] is None
    assert b == (0.0, 0.0, None, 0.0) and c == (None,) * 4


def test_fold_statistics_exclude_held_out_fold(spark):
    def compute_statistics(held_out_value):
        rows = [(0, held_out_value, 1), (1, 1, 0), (1, 2, 0), (2, 3, 0)]
        folds_df = create_df(spark, rows, "fold long, x long, label long")
        return (
            features.compute_fold_statistics(folds_df, ["x"], "label", 3)
            .where("fold = 0")
            .collect()
        )

    assert (
        compute_statistics(5)
        == compute_statistics(10**18)
        == [(0, "x", 3, 2.0, math.sqrt(2 / 3), 1.0, None)]
    )
