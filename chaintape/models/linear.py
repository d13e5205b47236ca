"""Linear and logistic regression models, fitted with Spark ML and scored as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, expr, lit

# A small L2 penalty keeps the fit well defined under collinearity or perfect class separation.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, one weight per feature and an optional logit link."""

    intercept: float
    weights: dict[str, float]
    is_logistic: bool = False

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str, is_logistic: bool
    ) -> "LinearModel":
        """Fit a model to the SQL expression ``label``. A constant label yields a constant model."""
        labelled = examples.selectExpr(*features, f"CAST({label} AS DOUBLE) AS label")
        row_count, label_mean, has_variance = labelled.selectExpr(
            "count(*)", "avg(label)", "min(label) < max(label)"
        ).first()
        if not row_count:
            return cls(0.0, {}, is_logistic)
        if not has_variance:
            return cls(label_mean, {})
        model = GeneralizedLinearRegression(
            family="binomial" if is_logistic else "gaussian",
            regParam=RIDGE_PENALTY,
            tol=1e-4,
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                labelled
            )
        )
        weights = dict(zip(features, map(float, model.coefficients), strict=True))
        return cls(model.intercept, weights, is_logistic)

    def predict(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        terms = [
            f"{weight!r}D * `{name}`" for name, weight in sorted(self.weights.items())
        ]
        score = " + ".join([f"{self.intercept!r}D", *terms])
        return expr(f"1 / (1 + exp(-({score})))" if self.is_logistic else score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON record to a new directory."""
        map_args = [lit(item) for pair in self.weights.items() for item in pair]
        record = spark.range(1, numPartitions=1).select(
            lit(self.intercept).alias("intercept"),
            create_map(*map_args).cast("map<string, double>").alias("weights"),
            lit(self.is_logistic).alias("is_logistic"),
        )
        record.write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        schema = "intercept double, weights map<string, double>, is_logistic boolean"
        return cls(*spark.read.schema(schema).json(path).first())
