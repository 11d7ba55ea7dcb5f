"""Logistic regression with a base-rate fallback for empty or single-class training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

CATEGORY_HASH_BUCKETS = 4_096


def assemble_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    num_buckets: int = CATEGORY_HASH_BUCKETS,
) -> DataFrame:
    """Add a ``features`` vector of unscaled numeric columns and hashed categorical columns."""
    input_cols = list(numeric_cols)
    if categorical_cols:
        hasher = FeatureHasher(
            numFeatures=num_buckets,
            inputCols=list(categorical_cols),
            outputCol="_hashed",
        )
        df = hasher.transform(df)
        input_cols = [*input_cols, "_hashed"]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(df).drop("_hashed")


@dataclass(frozen=True)
class Classifier:
    """A binary classifier that predicts the smoothed base rate if a class had no examples."""

    base_rate: float
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, df: DataFrame, label_col: str, penalty: float = 0.01) -> "Classifier":
        """Fit a model predicting boolean ``label_col`` from ``features`` with an L2 ``penalty``."""
        total, positives = df.agg(count("*"), count_if(label_col)).first()
        base_rate = (positives + 1) / (total + 2)
        if positives in (0, total):
            return cls(base_rate, None)
        training = df.select("features", col(label_col).cast("double").alias("label"))
        return cls(
            base_rate, LogisticRegression(regParam=penalty, tol=1e-4).fit(training)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the predicted ``probability`` of the positive class."""
        if self.model is None:
            return df.drop("features").withColumn("probability", lit(self.base_rate))
        probability = vector_to_array(col("probability"))[1].alias("probability")
        return self.model.transform(df).select(
            *df.drop("features").columns, probability
        )
