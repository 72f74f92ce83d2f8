"""Tests for the ML models against NumPy baselines, held-out rows and degenerate training data."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel

from brewflow.models import milk_types, nutrition_profiles
from brewflow.models.calories import CalorieModel, estimate_calories
from brewflow.models.nutrition_profiles import (
    MEASURES,
    NutritionProfiles,
    cluster_nutrition_profiles,
)
from brewflow.schemas import NUTRIENTS, PRODUCT_TABLE
from brewflow.sources.dataset import read_table
from tests.helpers import assert_rows_equal, make_df


@pytest.fixture
def products(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "coffee_products")


def make_product(
    product_id: int, calories: int | None, fat: float = 1.0, milk: int | None = 0
) -> tuple:
    """Build a product row with all three fat columns set to ``fat`` and the other nutrients constant."""
    return (
        product_id,
        "Latte",
        "tall",
        milk,
        0,
        350,
        calories,
        fat,
        fat,
        fat,
        5,
        5,
        0.1,
        0.1,
        0.1,
        0,
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
    labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            squared_distances_to_centroids(points, labels).argmin(axis=1),
            labels,
        )
    return squared_distances_to_centroids(points, labels).min(axis=1).sum()


def test_calorie_estimates_match_least_squares_fit(spark, work, products):
    rows = (
        estimate_calories(products, work.output)
        .join(products.drop("calories"), "id")
        .toPandas()
    )
    assert len(rows) == products.dropna(subset=NUTRIENTS.names).count()
    labeled = rows.dropna(subset="calories")
    design_matrix = np.column_stack([labeled[NUTRIENTS.names], np.ones(len(labeled))])
    ols_rmse = rmse(
        design_matrix @ np.linalg.lstsq(design_matrix, labeled.calories)[0]
        - labeled.calories
    )
    assert rmse(labeled.predicted_calories - labeled.calories) == pytest.approx(
        ols_rmse, rel=1e-6
    )
    assert CalorieModel.load(
        spark, f"{work.output}/calorie_model.json"
    ).training_rmse == pytest.approx(ols_rmse, rel=1e-6)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [
                make_product(1, 10, 1.0),
                make_product(2, 20, 2.0),
                make_product(3, None, 3.0),
                make_product(4, 9, float("nan")),
            ],
            [10, 20, 30],
        ),
        ([make_product(1, 10), make_product(2, 20)], [15, 15]),
        ([make_product(1, 7), make_product(2, None, 2.0)], [7, 7]),
        ([make_product(1, 0), make_product(2, 0, 2.0)], [0, 0]),
        ([make_product(1, None)], [None]),
    ],
    ids=["collinear", "constant nutrients", "one row", "zero calories", "no calories"],
)
def test_calorie_estimates_from_degenerate_tables(spark, work, rows, expected):
    predictions = (
        estimate_calories(make_df(spark, rows, PRODUCT_TABLE), work.output)
        .orderBy("id")
        .collect()
    )
    assert [row.predicted_calories for row in predictions] == pytest.approx(
        expected, abs=1e-3
    )


def test_clustering_is_near_optimal_and_deterministic(spark, work, products):
    assignments = cluster_nutrition_profiles(products, work.output)
    rows = assignments.join(products, "id").toPandas()
    features = rows[list(MEASURES)].to_numpy(float)
    labels = rows.cluster_id.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(8))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert distances[np.arange(len(points)), labels].sum() <= 1.15 * min(
        compute_kmeans_cost(points, s) for s in range(10)
    )

    loaded_model = NutritionProfiles.load(
        spark, f"{work.output}/nutrition_profiles.json"
    )
    assert_rows_equal(
        loaded_model.assign(products).select("id", "cluster_id"), assignments
    )
    assert_rows_equal(
        cluster_nutrition_profiles(products.repartition(5), f"{work.output}/again"),
        assignments,
    )


def test_multi_task_clustering_has_comparable_cost_and_is_deterministic(
    products, monkeypatch
):
    def compute_cost(model: NutritionProfiles) -> float:
        means, stddevs = np.array([model.scaling[name] for name in MEASURES]).T
        points = (
            products.select(*MEASURES).dropna().toPandas().to_numpy() - means
        ) / stddevs
        return ((points[:, None] - model.centres) ** 2).sum(axis=2).min(axis=1).sum()

    single_task_model = NutritionProfiles.fit(products)
    monkeypatch.setattr(nutrition_profiles, "ROWS_PER_TASK", 700)
    multi_task_model = NutritionProfiles.fit(products)
    assert compute_cost(multi_task_model) <= 1.15 * compute_cost(single_task_model)
    assert np.allclose(
        NutritionProfiles.fit(products.repartition(3)).centres, multi_task_model.centres
    )


@pytest.mark.parametrize("different", [0, 1, 3, 8])
def test_up_to_k_distinct_points_get_one_cluster_each(spark, work, different):
    calories = [4**power for power in range(different)]
    rows = [
        make_product(i, value)
        for i, value in enumerate([*calories, *calories[:1] * 500, None])
    ]
    assignments = cluster_nutrition_profiles(
        make_df(spark, rows, PRODUCT_TABLE), work.output
    )
    assert_rows_equal(
        assignments.select("cluster_id").distinct(),
        [(cluster_id,) for cluster_id in range(different)],
    )


def test_milk_types_are_predicted_for_held_out_rows(spark, work, products):
    predictions = milk_types.classify_milk_types(products, work.output)
    assert (
        predictions.where("predicted_milk_type IS NOT NULL").count() == products.count()
    )
    accuracy = spark.read.json(f"{work.output}/milk_type_accuracy").collect()
    assert len(accuracy) == 3
    assert min(row.accuracy for row in accuracy) >= 0.85
    assert (
        sum(row.held_out_rows for row in accuracy)
        == products.where("milk IS NOT NULL AND id % 5 = 0").count()
    )
    loaded_model = DecisionTreeClassificationModel.load(
        f"{work.output}/milk_type_model"
    )
    assert_rows_equal(milk_types.predict(products, loaded_model), predictions)


@pytest.mark.parametrize(("known_id", "expected"), [(5, None), (6, "coconut_milk")])
def test_held_out_rows_are_excluded_from_training(spark, work, known_id, expected):
    products = make_df(spark, [make_product(known_id, 1, milk=5), (1,)], PRODUCT_TABLE)
    assert_rows_equal(
        milk_types.classify_milk_types(products, work.output).select(
            "predicted_milk_type"
        ),
        [(expected,)] * 2,
    )
