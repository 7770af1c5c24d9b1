import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from roomlake.errors import MissingDataError
from roomlake.jobs import prediction
from roomlake.jobs import queries as jobs
from roomlake.jobs.warehouse import Warehouse
from roomlake.operators.sampling import assign_fold, undersample, with_random_draws
from roomlake.plans.learning import assessment, features, forest, market_models, queries
from roomlake.schemas import TRAINING_ROW_SCHEMA
from roomlake.sources.inputs import read_input
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    day,
    create_dataframe,
    listing,
    collect_sorted_rows,
    fetch_sql_rows,
)

FLOOR_LEVEL, DISTRICT, STATUS = map(
    TRAINING_ROW_SCHEMA.names.index, ("floor_level", "district", "status")
)


@pytest.fixture(scope="module")
def training(sample_dir):
    return fetch_sql_rows(sample_dir, "training_rows")


@pytest.fixture(scope="module")
def class_size(training):
    return min(Counter(row[STATUS] for row in training).values())


def assert_similar_distribution(sample, population, column_index):
    sample_counts = Counter(row[column_index] for row in sample)
    for value, count in Counter(row[column_index] for row in population).items():
        expected_fraction = pytest.approx(
            count / len(population), abs=2 / math.sqrt(len(sample))
        )
        assert sample_counts[value] / len(sample) == expected_fraction


def test_balancing_preserves_majority_class_distribution(
    spark, sample_dir, training, class_size
):
    rows = collect_sorted_rows(queries.balance_classes(spark, sample_dir))
    assert Counter(row[STATUS] for row in rows) == {0: class_size, 1: class_size}
    assert not Counter(rows) - Counter(training)
    sampled_closed, all_closed = (
        [row for row in dataset if row[STATUS] == 0] for dataset in (rows, training)
    )
    assert_similar_distribution(sampled_closed, all_closed, DISTRICT)
    assert_similar_distribution(sampled_closed, all_closed, FLOOR_LEVEL)


def test_train_test_split_preserves_all_rows(spark, sample_dir, training):
    rows = collect_sorted_rows(queries.split_train_test(spark, sample_dir))
    assert_same_rows([row[:-1] for row in rows], training)
    test_rows = [row for row in rows if row[-1] == "test"]
    assert len(test_rows) == math.ceil(len(training) / 5)
    assert_similar_distribution(test_rows, training, STATUS)
    assert_similar_distribution(test_rows, training, DISTRICT)


def test_training_reports_held_out_accuracy(spark, sample_dir, class_size):
    [metrics] = jobs.train_status_forest(spark, sample_dir).collect()
    assert (
        metrics.test_rows
        == math.ceil(2 * class_size / 5)
        == 2 * class_size - metrics.train_rows
    )
    assert metrics.training_date == RUN_DATE
    assert 0.6 < metrics.accuracy == metrics.correct_rows / metrics.test_rows < 0.92


def test_forest_predictions_are_reproducible_after_repartition_and_reload(
    spark, sample_dir
):
    warehouse = Warehouse(spark, sample_dir)
    training_df = prediction.build_training_table(warehouse, RUN_DATE)
    model, repartitioned_model = (
        forest.fit(forest.build_training_set(forest.undersample_majority(df)), trees=5)
        for df in (training_df, training_df.repartition(7))
    )
    warehouse.output("status_model").write(model.save)
    features_df = forest.with_features(training_df)
    predictions = collect_sorted_rows(forest.predict(model, features_df))
    assert model.numFeatures == 43
    assert (
        collect_sorted_rows(forest.predict(repartitioned_model, features_df))
        == predictions
    )
    assert (
        collect_sorted_rows(
            forest.predict(prediction.load_status_model(warehouse), features_df)
        )
        == predictions
    )


def test_training_requires_both_classes(spark, data_of):
    with pytest.raises(MissingDataError):
        jobs.train_status_forest(
            spark, data_of(closed_status=[listing("1"), listing("2")])
        )


def test_feature_importance_is_zero_when_forest_has_no_splits(spark, data_of):
    data_dir = data_of(closed_status=[listing("1", status=0), listing("2", status=1)])
    assert set(
        collect_sorted_rows(queries.feature_importance(spark, data_dir), "importance")
    ) == {0}


def test_predictions_reflect_features_and_handle_numeric_nulls(spark, data_of):
    labels = [listing(str(n), rent=30 + n, status=int(n >= 40)) for n in range(80)]
    rooms = [
        listing("cheap", rent=35),
        listing("cheap too", rent=35),
        listing("dear", rent=100),
    ]
    rooms += [listing("vague", rent=100, area=None), listing("banded", floor="고")]
    data_dir = data_of(closed_status=labels, a_listings=rooms)
    predictions = dict(
        collect_sorted_rows(
            jobs.daily_status_prediction(spark, data_dir), "room_id", "status"
        )
    )
    assert predictions == {
        "cheap": 0,
        "cheap too": 0,
        "dear": 1,
        "vague": 1,
        "banded": None,
    }


def test_confusion_matrix_matches_test_size_and_accuracy(spark, sample_dir, class_size):
    cells = jobs.evaluate_status_model(spark, sample_dir).collect()
    counts = {(cell.actual, cell.predicted): cell.row_count for cell in cells}
    test_size = math.ceil(2 * class_size / 5)
    assert (
        sorted(counts) == [(0, 0), (0, 1), (1, 0), (1, 1)]
        and sum(counts.values()) == test_size
    )
    accuracy = (counts[0, 0] + counts[1, 1]) / test_size
    assert {(cell.test_rows, cell.accuracy) for cell in cells} == {
        (test_size, accuracy)
    }
    assert 0.6 < accuracy < 0.92


def test_two_category_column_is_encoded_as_one_feature(warehouse_of):
    labels = [
        listing("1", floor="1"),
        listing("2", floor="5"),
        listing("3", floor="B1"),
    ]
    warehouse = warehouse_of(closed_status=labels)
    prediction.build_training_table(warehouse, RUN_DATE)
    encoded_rows = collect_sorted_rows(prediction.fit_category_encoding(warehouse))
    assert encoded_rows == [("1", 0, None, 1, 2), ("2", 0, 0, 1, 2)]
    assert warehouse.read_report("learned_slots") == {
        "0": "floor_level_중",
        "1": "district_마포구",
    }
    assert collect_sorted_rows(
        warehouse.table("quarantine/label_floors").read(), "floor"
    ) == ["B1"]


def test_training_can_be_limited_to_latest_label_per_room(warehouse_of):
    labels = [
        listing("1", status=1, ds=day(1)),
        listing("1", status=0),
        listing("1", status=0),
    ]
    warehouse = warehouse_of(closed_status=labels)
    assert collect_sorted_rows(
        prediction.build_training_table(warehouse, RUN_DATE), "status"
    ) == [0, 0, 1]
    assert collect_sorted_rows(
        prediction.build_training_table(warehouse, RUN_DATE, True), "status"
    ) == [0]


def test_feature_importance_ranks_rent_above_all_districts(spark, sample_dir):
    ranked_features = collect_sorted_rows(
        queries.feature_importance(spark, sample_dir),
        "importance_rank",
        "feature",
        "importance",
    )
    ranks, names, importances = map(list, zip(*ranked_features))
    assert ranks == list(range(1, 36)) and importances == sorted(
        importances, reverse=True
    )
    assert sum(importances) == pytest.approx(1)
    assert not any(
        name.startswith("district_") for name in names[: names.index("rent")]
    )


def test_tuning_selects_most_accurate_hyperparameters(spark, sample_dir, class_size):
    results = queries.tune_status_forest(spark, sample_dir).collect()
    assert sorted(row[:3] for row in results) == [
        (trees, depth, 2 * class_size) for trees in (20, 100) for depth in (5, 10, 15)
    ]
    best = min(results, key=lambda row: (-row.accuracy, row.tree_count, row.max_depth))
    assert [row for row in results if row.chosen] == [
        best
    ] and 0.6 < best.accuracy < 0.92


def test_cross_validation_fits_once_per_fold_and_matches_separate_fits(
    spark, monkeypatch
):
    labels = [
        listing(
            str(n),
            rent=n % 17,
            deposit=n % 13,
            area=n % 11,
            status=int(n % 17 + n % 7 > 10),
        )
        for n in range(300)
    ]
    training_df = features.training_rows(
        create_dataframe(spark, labels, "closed_status")
    )
    original_fit, fit_calls = forest.fit, []

    def spy_fit(df, *hyperparams):
        fit_calls.append(hyperparams)
        return original_fit(df, *hyperparams)

    monkeypatch.setattr(forest, "fit", spy_fit)
    report_df = assessment.cross_validate(training_df, [20], [2, 10], fit_partitions=1)
    assert fit_calls == [(20, 10)] * assessment.NUM_FOLDS

    balanced_df = forest.undersample_majority(training_df)
    correct_by_depth = Counter()
    for fold in range(assessment.NUM_FOLDS):
        is_held_out = assign_fold("room_id", assessment.NUM_FOLDS, forest.SEED) == fold
        fold_training_df = forest.build_training_set(
            balanced_df.filter(~is_held_out), partitions=1
        )
        validation_df = forest.with_features(balanced_df.filter(is_held_out))
        for depth in (2, 10):
            correct_by_depth[depth] += forest.Confusion.of(
                original_fit(fold_training_df, 20, depth), validation_df
            ).correct_rows
    expected = [
        (depth, count / balanced_df.count())
        for depth, count in correct_by_depth.items()
    ]
    assert collect_sorted_rows(report_df, "max_depth", "accuracy") == expected


def test_backtest_predicts_future_labels_without_leakage(spark, sample_dir):
    rows = queries.backtest_status_model(spark, sample_dir).collect()
    holdout_sql = "SELECT room_id, ds, status FROM result WHERE ds >= '2024-08-10'"
    assert_same_rows(
        [row[:3] for row in rows],
        fetch_sql_rows(sample_dir, "dated_training_rows", holdout_sql),
    )
    assert all(row.predicted == int(row.close_probability < 0.5) for row in rows)
    recalls = [
        statistics.mean(row.predicted == status for row in rows if row.status == status)
        for status in (0, 1)
    ]
    assert 0.6 < statistics.mean(recalls) < 0.92

    dated_df = features.training_rows(
        read_input(spark, sample_dir, "closed_status"), ["ds"]
    )
    flipped_status = F.expr(
        "CAST(IF(ds >= DATE '2024-08-10', 1 - status, status) AS SMALLINT)"
    )
    flipped_backtest_df = assessment.backtest(
        dated_df.withColumn("status", flipped_status), queries.BACKTEST_START_DATE
    )
    assert collect_sorted_rows(flipped_backtest_df, "close_probability") == sorted(
        row.close_probability for row in rows
    )


def test_fair_cost_outperforms_median_baseline(spark, sample_dir):
    rooms = queries.estimate_fair_cost(spark, sample_dir).collect()
    costs_sql = "SELECT room_id, deposit / 240 + rent AS cost FROM result WHERE area > 0 AND cost > 0"
    assert_same_rows(
        [room[:2] for room in rooms],
        fetch_sql_rows(sample_dir, "scoring_rows", costs_sql),
    )
    costs, estimates, ratios = np.array([room[1:] for room in rooms]).T
    assert np.isfinite(estimates).all() and (estimates > 0).all()
    assert ratios == pytest.approx(costs / estimates)
    assert np.median(abs(costs - estimates)) <= 0.8 * np.median(
        abs(costs - np.median(costs))
    )


def test_fair_cost_is_independent_of_own_rent(spark):
    def estimate_costs(own_rent):
        rooms = [listing(str(n), area=15.0 + n, rent=40 + n) for n in range(30)]
        rooms += [
            listing("own", rent=own_rent),
            listing("absurd", area=math.inf, rent=10**12),
        ]
        estimates_df = market_models.fair_costs(
            features.scoring_rows(create_dataframe(spark, rooms))
        )
        return dict(collect_sorted_rows(estimates_df, "room_id", "estimated_cost"))

    low_rent_estimates = estimate_costs(45)
    high_rent_estimates = estimate_costs(900)
    assert low_rent_estimates["own"] == pytest.approx(
        high_rent_estimates["own"]
    ) and math.isfinite(low_rent_estimates["absurd"])


@pytest.mark.parametrize("small_rooms", [0, 60])
def test_fair_cost_fits_large_expensive_rooms_despite_outlier(spark, small_rooms):
    rooms = [listing(f"large {n}", area=250.0, rent=1500) for n in range(60)]
    rooms += [listing(f"small {n}") for n in range(small_rooms)]
    rooms.append(listing("typing error", area=250.0, rent=10**9))
    estimates_df = market_models.fair_costs(
        features.scoring_rows(create_dataframe(spark, rooms))
    )
    ratios = collect_sorted_rows(
        estimates_df.filter("room_id != 'typing error'"), "cost_ratio"
    )
    assert ratios == pytest.approx([1] * (60 + small_rooms), abs=0.02)


def test_fair_cost_handles_two_or_fewer_rooms(spark):
    def estimate_costs(*rents):
        rooms_df = create_dataframe(
            spark, [listing(str(rent), rent=rent) for rent in rents]
        )
        estimates_df = market_models.fair_costs(features.scoring_rows(rooms_df))
        return [
            estimate
            for _, estimate in collect_sorted_rows(
                estimates_df, "room_id", "estimated_cost"
            )
        ]

    assert estimate_costs(45, 95) == pytest.approx([100, 50])
    assert (estimate_costs(45), estimate_costs()) == ([50], [])


def test_daily_predictions_agree_with_reference_forest(spark, sample_dir):
    training_df = features.training_rows(read_input(spark, sample_dir, "closed_status"))
    balanced_df = undersample(
        with_random_draws(training_df, seed=1), "status", forest.CLASSES
    )
    classifier = RandomForestClassifier(
        labelCol="status", numTrees=100, maxDepth=12, seed=1
    )
    reference_model = classifier.fit(forest.build_training_set(balanced_df))
    features_df = forest.with_features(queries.scoring_rows(spark, sample_dir))
    expected = collect_sorted_rows(
        forest.predict(reference_model, features_df), "room_id", "predicted"
    )
    actual = dict(
        collect_sorted_rows(
            jobs.daily_status_prediction(spark, sample_dir), "room_id", "status"
        )
    )
    assert (
        statistics.mean(actual[room_id] == status for room_id, status in expected)
        >= 0.7
    )


def test_training_uses_tuned_hyperparameters_unless_depth_is_set(spark, warehouse_of):
    labels = [listing(str(n), rent=n, status=n % 2) for n in range(40)]
    warehouse = warehouse_of(closed_status=labels)
    prediction.build_training_table(warehouse, RUN_DATE)
    tuning_df = spark.sql(
        "FROM VALUES (7, 11, true), (9, 2, false) t(tree_count, max_depth, chosen)"
    )
    warehouse.table("reports/tune_status_forest").replace(tuning_df)

    def train_and_get_hyperparams(**options):
        prediction.train_model(warehouse, RUN_DATE, **options)
        model = prediction.load_status_model(warehouse)
        return (
            len(model.treeWeights),
            model.getMaxDepth(),
            model.getMinInstancesPerNode(),
        )

    assert train_and_get_hyperparams() == (7, 11, 5)
    assert train_and_get_hyperparams(depth=3, smallest_leaf=1, fit_partitions=2) == (
        100,
        3,
        1,
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments = {
        row.room_id: row
        for row in queries.listing_segments(spark, sample_dir).collect()
    }
    features_sql = """SELECT room_id, ln(area), ln(deposit / 240 + rent), facility_count
              FROM result WHERE area > 0 AND deposit / 240 + rent > 0"""
    rooms = fetch_sql_rows(sample_dir, "scoring_rows", features_sql)
    assert set(segments) == {room[0] for room in rooms}
    labels = np.array([segments[room[0]].segment for room in rooms])
    assert {row[1:] for row in segments.values()} == set(enumerate(np.bincount(labels)))

    points = np.array([room[1:] for room in rooms])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("kinds", [0, 1, 3, 8, 9])
def test_segment_count_matches_distinct_rooms_up_to_eight(spark, kinds):
    areas = [20.0 + offset for offset in range(kinds)] + [20.0] * (200 if kinds else 0)
    rooms = [listing(f"{area}/{n}", area=area) for n, area in enumerate(areas)]
    segments_by_area = defaultdict(set)
    for room in market_models.segments(
        features.scoring_rows(create_dataframe(spark, rooms))
    ).collect():
        segments_by_area[room.room_id.partition("/")[0]].add(room.segment)
    assert [len(segments) for segments in segments_by_area.values()] == [1] * kinds
    assert len(set().union(*segments_by_area.values())) == min(kinds, 8)
