"""Estimate calories from nutrients to impute missing values and detect implausible ones."""

from dataclasses import asdict, dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewflow.models.features import filter_complete_rows, feature_vector
from brewflow.schemas import NUTRIENTS
from brewflow.storage import SharedPath


@dataclass(frozen=True)
class CalorieModel:
    """A linear regression model on the nine nutrients, with its training RMSE."""

    intercept: float
    coefficients: dict[str, float]
    training_rows: int
    training_rmse: float

    @classmethod
    def fit(cls, products: DataFrame) -> "CalorieModel | None":
        """Fit ordinary least squares on all complete rows using the normal equations. Return None if there are none."""
        complete_df = filter_complete_rows(products, ["calories", *NUTRIENTS.names])
        if complete_df.isEmpty():
            return None
        train_df = complete_df.select(
            "calories", feature_vector([F.col(name) for name in NUTRIENTS.names])
        )
        model = LinearRegression(
            labelCol="calories", solver="normal", maxIter=1_000, tol=1e-12
        ).fit(train_df)
        coefficients = dict(zip(NUTRIENTS.names, model.coefficients.toArray().tolist()))
        return cls(
            model.intercept,
            coefficients,
            model.summary.numInstances,
            model.summary.rootMeanSquaredError,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CalorieModel":
        return cls(**SharedPath(spark, path).read_json())

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).write_new_json(asdict(self))

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )


def estimate_calories(products: DataFrame, output_dir: str) -> DataFrame:
    """Fit a model, save it to ``output_dir``, and return ``predicted_calories`` for rows with complete nutrients."""
    model = CalorieModel.fit(products)
    if model:
        model.save(products.sparkSession, f"{output_dir}/calorie_model.json")
    predicted = model.prediction() if model else F.lit(None).cast("double")
    return filter_complete_rows(products, NUTRIENTS.names).select(
        "id", "calories", predicted.alias("predicted_calories")
    )
