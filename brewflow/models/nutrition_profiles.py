"""Cluster servings into nutrition profiles using k-means on their standardised calories and nutrients."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.models.features import filter_complete_rows, feature_vector
from brewflow.schemas import NUTRIENTS
from brewflow.storage import SharedPath, cached

MEASURES = ("calories", *NUTRIENTS.names)
PROFILE_COUNT = 8
KMEANS_INIT_RUNS = 3

# A k-means run converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

ROWS_PER_TASK = 50_000
MAX_TASKS = 20_000


@dataclass(frozen=True)
class NutritionProfiles:
    """Fitted clustering model: each feature's mean and standard deviation, and the centroids in standardised units."""

    scaling: dict[str, list[float]]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        products_df: DataFrame,
        count: int = PROFILE_COUNT,
        starts: int = KMEANS_INIT_RUNS,
    ) -> "NutritionProfiles | None":
        """Fit k-means on all complete rows with several seeds and return the model with the lowest training cost.

        Clusters are numbered in ascending order of calories. Returns None if there are no complete rows.

        Initialisation depends on partitioning, so rows are repartitioned and sorted by ``id`` alone. This makes the
        result deterministic regardless of the Spark cluster or input file layout.
        """
        complete_df = filter_complete_rows(products_df, MEASURES).select(
            "id", *MEASURES
        )
        row_count, *feature_stats = complete_df.agg(
            F.count("*"), *map(_mean_and_stddev, MEASURES)
        ).first()
        if row_count == 0:
            return None
        scaling = dict(zip(MEASURES, feature_stats))
        partitioned_df = complete_df.repartition(
            min(math.ceil(row_count / ROWS_PER_TASK), MAX_TASKS), "id"
        ).sortWithinPartitions("id")
        with cached(
            partitioned_df.select(feature_vector(_standardise_features(scaling)))
        ) as features_df:
            models = [_fit_k_means(features_df, count, seed) for seed in range(starts)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            scaling,
            sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NutritionProfiles":
        return cls(**SharedPath(spark, path).read_json())

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).write_new_json(asdict(self))

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the complete rows of a batch or streaming DataFrame with the nearest centroid's ``cluster_id``."""

        def squared_distance(centroid: Column) -> Column:
            squared_diffs = F.zip_with(
                "_point", centroid, lambda a, b: (a - b) * (a - b)
            )
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        return (
            filter_complete_rows(df, MEASURES)
            .withColumn("_point", F.array(*_standardise_features(self.scaling)))
            .withColumn(
                "_distances", F.transform(F.lit(self.centres), squared_distance)
            )
            .withColumn(
                "cluster_id",
                (F.array_position("_distances", F.array_min("_distances")) - 1).cast(
                    "int"
                ),
            )
            .drop("_point", "_distances")
        )


def cluster_nutrition_profiles(products_df: DataFrame, folder: str) -> DataFrame:
    """Fit the model, save it to ``folder`` for later scoring, and return each complete row's ``cluster_id``."""
    profiles = NutritionProfiles.fit(products_df)
    if profiles is None:
        return products_df.limit(0).select(
            "id", F.lit(None).cast("int").alias("cluster_id")
        )
    profiles.save(products_df.sparkSession, f"{folder}/nutrition_profiles.json")
    return profiles.assign(products_df).select("id", "cluster_id")


def _mean_and_stddev(name: str) -> Column:
    """Return ``[mean, stddev]``, forcing stddev to exactly 0 for a constant column to avoid floating-point error."""
    return F.expr(
        f"array(avg({name}), if(min({name}) = max({name}), 0D, stddev_pop({name})))"
    )


def _standardise_features(scaling: dict[str, list[float]]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling.items()
    ]


def _fit_k_means(features_df: DataFrame, count: int, seed: int) -> KMeansModel:
    kmeans = KMeans(k=count, seed=seed, maxIter=100, tol=TOLERANCE)
    model = kmeans.fit(features_df)
    if len(model.clusterCenters()) < count:
        # With many duplicates, the default two init steps can miss rare points; each extra step finds a new one.
        model = kmeans.setInitSteps(count).fit(features_df)
    return model
