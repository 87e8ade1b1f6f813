"""Models that predict missing attributes for cars that the filters drop or misclassify."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal
from carsift.functions.urls import extract_brand, extract_model
from carsift.operators.records import deduplicate_engines
from carsift.schema import NUMERIC_COLUMNS, TECHNICAL_COLUMNS
from carsift.sources.folders import materialize_with_metrics, new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load

_TEST_SPLIT_MODULUS = 5
# Allocate enough hash buckets per category to keep collisions rare, capped at a model size of 32 MB.
_HASH_BUCKETS_PER_CATEGORY = 32
_MAX_HASH_BUCKETS = 1 << 22
_REG_PARAM = 0.001
_NUMERIC_TECHNICAL_COLUMNS = tuple(
    name for name in TECHNICAL_COLUMNS if name in NUMERIC_COLUMNS
)


@dataclass(frozen=True)
class Target:
    """A label expression and its feature columns. ``label`` is null where unknown, and boolean if ``binary``."""

    label: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()
    binary: bool = False


FUEL_AVG = Target(
    # Higher averages are ranges that were parsed as a single number.
    label="IF(fuel_reports_count >= 5 AND fuel_avg > 0 AND fuel_avg < 30, fuel_avg, NULL)",
    numbers=_NUMERIC_TECHNICAL_COLUMNS,
    categories=("fuel",),
)
HIGH_RATING = Target(
    label="IF(rating_count >= 5, rating >= 4, NULL)",
    numbers=_NUMERIC_TECHNICAL_COLUMNS,
    categories=("fuel", "brand"),
    binary=True,
)
SALOON_OR_ESTATE = Target(
    label="""CASE WHEN name RLIKE 'Sedan|Kombi|Tourer|Wagon|Variant' THEN true
                  WHEN name RLIKE 'Hatchback|Liftback|Crossover' THEN false END""",
    numbers=("doors", "seats", "length", "width", "height", "trunk", "weight"),
    categories=("doors",),
    binary=True,
)


def assign_splits(engines: DataFrame, target: Target) -> DataFrame:
    """Add ``label`` and ``role`` (train, test or unlabelled).

    Split by car model to avoid leakage, because engines of the same model are near-duplicates.
    """
    held_out = (
        f"pmod(xxhash64(concat_ws('/', brand, model)), {_TEST_SPLIT_MODULUS}) = 0"
    )
    labelled = engines.withColumns(
        {
            "brand": extract_brand(),
            "model": extract_model(),
            "label": F.expr(target.label),
        }
    )
    return labelled.selectExpr(
        "*", f"IF(label IS NULL, 'unlabelled', IF({held_out}, 'test', 'train')) AS role"
    )


def fit_model(train: DataFrame, target: Target) -> PipelineModel:
    """Fit a linear or logistic regression on ``truth``, with preprocessing for nulls, outliers and unseen values."""
    features = _numeric_features(train, target)
    names = [f"feature_{index}" for index in range(len(features))]
    columns = listed(f"{feature} AS {name}" for feature, name in zip(features, names))
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        _build_category_hasher(train, target),
        VectorAssembler(inputCols=[*names, "categories"], outputCol="features"),
    ]
    if target.binary:
        estimator = LogisticRegression(
            labelCol="truth", family="binomial", regParam=_REG_PARAM, tol=1e-4
        )
    else:
        estimator = LinearRegression(labelCol="truth", regParam=_REG_PARAM)
    return PipelineModel(
        [*stages, estimator.fit(PipelineModel(stages).transform(train))]
    )


def train_and_predict(engines: DataFrame, target: Target, output_dir: str) -> DataFrame:
    """Fit on the training split and return a ``prediction`` (``probability`` if binary) for every car.

    The model is saved as ``model`` in the new directory ``output_dir`` and reloaded for inference.
    Its test metric is written next to it as ``evaluation``. If the training split is empty, no model
    is fitted and every car gets the same default value.
    """
    output_col = "probability" if target.binary else "prediction"
    cars, train_count, test_count = materialize_with_metrics(
        assign_splits(engines, target).selectExpr("*", "DOUBLE(label) AS truth"),
        "labelled",
        "count_if(role = 'train')",
        "count_if(role = 'test')",
    )
    if not train_count:
        return cars.select(
            "url",
            "role",
            "label",
            F.lit(0.5 if target.binary else 0.0).alias(output_col),
        )

    fit_model(cars.filter("role = 'train'"), target).save(f"{output_dir}/model")
    predictions = PipelineModel.load(f"{output_dir}/model").transform(cars)
    if target.binary:
        predictions = predictions.withColumn(
            output_col, vector_to_array(F.col(output_col))[1]
        )

    metric_value = (
        _evaluate(predictions.filter("role = 'test'"), target) if test_count else None
    )
    evaluation = engines.sparkSession.sql(
        "SELECT :metric AS metric, DOUBLE(:figure) AS value, BIGINT(:train) AS train_rows, BIGINT(:test) AS test_rows",
        args={
            "metric": "area_under_roc" if target.binary else "mean_absolute_error",
            "figure": metric_value,
            "train": train_count,
            "test": test_count,
        },
    )
    publish(evaluation, f"{output_dir}/evaluation")
    return predictions.select("url", "role", "label", output_col)


def fuel_avg_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict real-world fuel consumption from technical data, for cars with too few owner reports."""
    return _run_predictor(spark, data_dir, FUEL_AVG)


def high_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a car with too few ratings would be rated at least four stars."""
    return _run_predictor(spark, data_dir, HIGH_RATING)


def body_style_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify saloons and estates from their measurements when the name does not state the body style."""
    return _run_predictor(spark, data_dir, SALOON_OR_ESTATE)


def _run_predictor(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    return train_and_predict(
        deduplicate_engines(load(spark, data_dir, "cars")),
        target,
        new_scratch_path(spark, "predictor"),
    )


def _numeric_features(train: DataFrame, target: Target) -> list[str]:
    """Build SQL to median-centre and scale each numeric feature, imputing the median for nulls, zeros and outliers."""
    quantiles = train.agg(
        *exprs(
            *(
                f"percentile_approx(DOUBLE({name}), array(0.03, 0.5, 0.97))"
                for name in target.numbers
            )
        )
    ).first()
    features = []
    for name, column_quantiles in zip(target.numbers, quantiles):
        low, median, high = column_quantiles or (0.0, 0.0, 0.0)
        span = high - low or 1.0
        is_valid = f"{name} >= {literal(low - span)} AND {name} <= {literal(high + 2 * span)} AND {name} <> 0"
        features.append(
            f"IF({is_valid}, ({name} - {literal(median)}) / {literal(span)}, 0)"
        )
    return features


def _build_category_hasher(train: DataFrame, target: Target) -> FeatureHasher:
    """Build a hasher that encodes every category, however rare. Null and unseen categories get the baseline."""
    names = list(target.categories)
    cardinality = sum(train.agg(F.lit(1), *map(F.approx_count_distinct, names)).first())
    num_buckets = min(_HASH_BUCKETS_PER_CATEGORY * cardinality, _MAX_HASH_BUCKETS)
    return FeatureHasher(
        inputCols=names,
        categoricalCols=names,
        numFeatures=num_buckets,
        outputCol="categories",
    )


def _evaluate(test: DataFrame, target: Target) -> float:
    if target.binary:
        return BinaryClassificationEvaluator(
            labelCol="truth", rawPredictionCol="probability"
        ).evaluate(test)
    return test.agg(F.expr("avg(abs(prediction - truth))")).first()[0]
