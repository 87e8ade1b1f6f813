"""Tests for the ML jobs, using held-out metrics and exact reference solutions."""

import re
from html import unescape

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carsift.catalog import SPEC_PAGE
from carsift.learning import predictors
from carsift.learning.segments import car_segments, cluster_cars
from carsift.learning.weights import fit_weights, learned_weights
from carsift.operators.records import deduplicate_engines
from carsift.plans.filtering import shortlist
from carsift.plans.quality_sql import DEDUPLICATED_ENGINES
from carsift.plans.ranking_sql import RANKING
from carsift.sources.published import VersionedTable
from carsift.sources.tables import load
from tests.samples import SITE, car, engine_path, title
from tests.support import (
    assert_same_rows,
    make_df,
    compute_percent_ranks,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

OUTLIER_CARS = [
    {"url": "no values"},
    car("absurd", length=2**31 - 1, weight=-(2**31), acc=1e308, fuel="steam"),
]
# Label variants that the redesigned sample sites use for easily confused fields.
LABEL_VARIANTS = {
    "doors": "Liczba drzwi|Drzwi|Ilość drzwi|Wejścia do nadwozia",
    "seats": "Liczba miejsc|Miejsca siedzące|Liczba osób|Ilu podróżnych",
    "length": "Długość|Długość całkowita|Dł. nadwozia|Wymiar wzdłużny",
    "width": "Szerokość|Szerokość bez lusterek|Szer. nadwozia|Wymiar poprzeczny",
    "height": "Wysokość|Wysokość całkowita|Wys. nadwozia|Wymiar pionowy",
    "trunk": "Minimalna pojemność bagażnika[^<]*|Bagażnik|Kufer|Przestrzeń na bagaż",
    "weight": "Minimalna masa własna pojazdu[^<]*|Masa własna|Waga|Ciężar pustego auta",
}


def held_out_rows(predictions_df):
    """Validate the predictions and their split, then return the test and train rows as pandas DataFrames."""
    predictions = predictions_df.toPandas()
    labelled = predictions[predictions.role != "unlabelled"]
    assert predictions.url.is_unique and np.isfinite(predictions.iloc[:, -1]).all()
    assert (predictions.label.isna() == (predictions.role == "unlabelled")).all()
    assert 0.1 < (labelled.role == "test").mean() < 0.3
    assert (
        labelled.groupby(labelled.url.str.split("/").str[4:6].str.join("/"))
        .role.nunique()
        .max()
        == 1
    )
    return (
        predictions[predictions.role == "test"],
        predictions[predictions.role == "train"],
    )


def test_fuel_avg_model_outperforms_median_baseline(spark, tables):
    test, train = held_out_rows(predictors.fuel_avg_model(spark, tables))
    assert (test.prediction - test.label).abs().mean() <= 0.6 * (
        train.label.median() - test.label
    ).abs().mean()


@pytest.mark.parametrize(
    ("query", "floor"),
    [(predictors.high_rating_model, 0.68), (predictors.body_style_model, 0.8)],
)
def test_classifiers_meet_minimum_auc_on_test_set(spark, tables, query, floor):
    test, _ = held_out_rows(query(spark, tables))
    positive_probs, negative_probs = (
        test.probability[test.label == label].to_numpy() for label in (True, False)
    )
    assert (positive_probs[:, None] > negative_probs).mean() >= floor
    assert test.probability.between(0, 1).all()


@pytest.fixture(scope="module")
def lawful_tables(spark, tmp_path_factory):
    """Write synthetic cars with labels derived from their features, including nulls and 10x outliers."""
    rng = np.random.default_rng(0)
    cars = list(OUTLIER_CARS)
    for i in range(400):
        weight, length, hp = rng.integers([1000, 3900, 70], [1800, 4900, 200]).tolist()
        name = "Auto Kombi" if length > 4400 else "Auto Hatchback"
        labels = {"name": name, "fuel_avg": weight / 200, "rating": 3 + hp / 135}
        record = car(
            SITE + engine_path(model=f"m{i // 2}"),
            weight=weight,
            length=length,
            hp=hp,
            **labels,
        )
        if i % 20 == 0:
            column = str(rng.choice(["weight", "length", "hp"]))
            record[column] = None if i % 40 else 10 * record[column]
        cars += [record] * (1 + i % 2)
    return write_tables(tmp_path_factory.mktemp("lawful"), cars=cars)


def test_fuel_avg_model_learns_known_relationship_despite_outliers(
    spark, lawful_tables
):
    test, _ = held_out_rows(predictors.fuel_avg_model(spark, lawful_tables))
    assert (test.prediction - test.label).abs().median() < 0.05


@pytest.mark.parametrize(
    "query", [predictors.high_rating_model, predictors.body_style_model]
)
def test_classifiers_learn_known_classes_despite_outliers(spark, lawful_tables, query):
    test, _ = held_out_rows(query(spark, lawful_tables))
    assert ((test.probability > 0.5) == test.label).mean() >= 0.9


def test_classifier_handles_high_cardinality_brand_feature(spark, tmp_path):
    labelled_paths = [
        (engine_path(brand=f"b{i % 600}", model=f"m{i // 600}"), i % 2)
        for i in range(3600)
    ]
    cars_df = make_df(
        spark,
        [
            car(SITE + path, rating=3.5 + is_high_rated)
            for path, is_high_rated in labelled_paths
        ],
        "cars",
    )
    test, _ = held_out_rows(
        predictors.train_and_predict(cars_df, predictors.HIGH_RATING, str(tmp_path))
    )
    positive_probs, negative_probs = (
        test.probability[test.label == label].to_numpy() for label in (True, False)
    )
    assert (positive_probs[:, None] > negative_probs).mean() >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    engines_df = deduplicate_engines(
        load(spark, small_tables, "cars").union(make_df(spark, OUTLIER_CARS, "cars"))
    )
    split_df = predictors.assign_splits(engines_df, predictors.FUEL_AVG)
    corrupted_df = split_df.withColumn(
        "fuel_avg", F.expr("IF(role = 'test', 29, fuel_avg)")
    ).select(engines_df.columns)
    original_predictions_df, corrupted_predictions_df = (
        predictors.train_and_predict(
            cars_df, predictors.FUEL_AVG, str(tmp_path / name)
        ).drop("label")
        for name, cars_df in (("true", engines_df), ("falsified", corrupted_df))
    )
    assert_same_rows(original_predictions_df, corrupted_predictions_df)
    assert original_predictions_df.where("prediction NOT BETWEEN 0 AND 30").isEmpty()
    error_metrics = [
        VersionedTable(spark, f"{tmp_path}/{name}/evaluation").read().first()
        for name in ("true", "falsified")
    ]
    assert error_metrics[0].value < 2 < error_metrics[1].value
    assert (
        PipelineModel.load(f"{tmp_path}/true/model").transform(split_df).count()
        == engines_df.count()
    )


@pytest.mark.parametrize("rating", [None, 3.0, 4.5])
def test_classifier_handles_single_class_or_no_labels(spark, tmp_path, rating):
    cars = [car(SITE + engine_path(model=f"m{i}"), rating=rating) for i in range(12)]
    predictions_df = predictors.train_and_predict(
        make_df(spark, cars, "cars"), predictors.HIGH_RATING, str(tmp_path)
    )
    assert predictions_df.where("probability BETWEEN 0 AND 1").count() == len(cars)


def test_clustering_converges_to_compact_segments(spark, tables):
    ranks_by_url = compute_percent_ranks(DEDUPLICATED_ENGINES, tables)
    urls, segments, distances = map(
        np.array, zip(*collect_sorted_rows(car_segments(spark, tables)))
    )
    assert list(urls) == list(ranks_by_url) and set(segments) == {1, 2, 3, 4, 5, 6}
    features = np.array(list(ranks_by_url.values()))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(1, 7)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(urls)), segments - 1]
    )
    assert (centroid_distances.argmin(axis=1) == segments - 1).mean() >= 0.95
    assert (distances**2).sum() <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_cars_than_segments(spark, tmp_path):
    cars_df = make_df(
        spark, [car("a"), car("b"), car("c", hp=300), car("d", hp=None)], "cars"
    )
    (_, segment_a, _), (_, segment_b, _), (_, segment_c, distance) = (
        collect_sorted_rows(cluster_cars(cars_df, str(tmp_path)))
    )
    assert segment_a == segment_b != segment_c and distance == 0
    assert collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read().select("cars", "hp")
    ) == [(1, 1.0), (2, 0.0)]


def test_weights_match_least_squares_solution(spark, any_tables):
    weights = learned_weights(spark, any_tables).collect()
    cars = run_sql(RANKING, any_tables).to_pandas().assign(intercept_s=1.0)
    solution, residual, *_ = np.linalg.lstsq(
        cars[[f"{row.term}_s" for row in weights]], cars.rating
    )
    assert [row.term for row in weights] == [
        "intercept",
        "acc",
        "cc",
        "fuel_avg",
        "trunk",
        "weight",
        "vmax",
        "year_from",
    ]
    assert [row.coefficient for row in weights] == pytest.approx(solution, abs=1e-9)
    assert weights[0].r_squared == pytest.approx(
        1 - residual[0] / len(cars) / cars.rating.var(ddof=0), abs=1e-9
    )
    assert {row.cars for row in weights} == {len(cars)}


def test_fit_weights_handles_collinear_features_and_constant_rating(spark, tables):
    cars_df = shortlist(spark, tables)
    collinear_weights_df = fit_weights(cars_df.withColumn("cc", F.col("weight")))
    assert set(
        collect_sorted_rows(collinear_weights_df.select("coefficient", "r_squared"))
    ) == {(None, None)}
    constant_rating_weights = fit_weights(
        cars_df.withColumn("rating", F.lit(4.1))
    ).collect()
    assert [row.coefficient for row in constant_rating_weights] == pytest.approx(
        [4.1] + [0] * 7, abs=1e-9
    )
    assert constant_rating_weights[0].r_squared is None


def assert_records_recovered(records_df, expected_sql, tables):
    """Assert that pages with uppercase labels the rules miss are recovered and the rest match ``expected_sql``."""
    uppercase_pattern = "|".join(
        re.escape(rule.label_is.upper()) for rule in SPEC_PAGE.fields if rule.label_is
    )
    pages = collect_sorted_rows(
        run_sql("SELECT url, html FROM site_pages WHERE html IS NOT NULL", tables)
    )
    uppercase_label_urls = {
        url
        for url, html in pages
        if re.search(f">(?:{uppercase_pattern})<", unescape(html))
    }
    actual_rows = collect_sorted_rows(records_df)
    assert uppercase_label_urls <= {url for url, *_ in actual_rows}
    assert [
        row for row in actual_rows if row[0] not in uppercase_label_urls
    ] == collect_sorted_rows(run_sql(expected_sql, tables))
