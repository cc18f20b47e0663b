"""A short-text classifier that can be saved and applied to batch or streaming DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_position,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    unwrap_udt,
)

from placefeed.storage import materialize

_SLOTS_PER_TERM = 4
# Caps the model size, since every task holds a copy. Larger vocabularies get more hash collisions.
_MAX_WEIGHTS = 1 << 20
_MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class TextClassifier:
    """Multinomial logistic regression on binary features hashed from `terms`."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, penalty: float = 2.0, tolerance: float = 1e-3
    ) -> TextClassifier | None:
        """Train a model to predict `label` from `terms`, or return None if the input is empty.

        Every term is hashed to a feature with one weight per class. `penalty` is the L2
        regularization strength relative to the summed loss, so its effect shrinks as the training
        set grows. Training stops when the loss or its gradient converges to within `tolerance`.
        """
        train_df = materialize(
            train_df.select("label", array_distinct("terms").alias("terms"))
        )
        class_counts = dict(train_df.groupBy("label").count().collect())
        if not class_counts:
            return None
        classes = sorted(class_counts)
        terms = train_df.select(explode("terms").alias("term"))
        (vocab_size,) = terms.agg(approx_count_distinct("term")).first()
        num_features = min(
            _SLOTS_PER_TERM * vocab_size + 1, _MAX_WEIGHTS // len(classes)
        )
        vectorizer = HashingTF(
            numFeatures=num_features, binary=True, inputCol="terms", outputCol="slots"
        )
        lr = LogisticRegression(
            featuresCol="slots",
            labelCol="class_no",
            family="multinomial",
            regParam=penalty / sum(class_counts.values()),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=tolerance,
        )
        class_no = array_position(lit(classes), col("label")) - 1
        lr_model = lr.fit(
            vectorizer.transform(train_df.withColumn("class_no", class_no))
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=classes
        )
        return cls(PipelineModel([vectorizer, lr_model, label_decoder]))

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a saved classifier from `path`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        self.model.write().save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `terms` with the `predicted` label and its probability as `confidence`."""
        vectorizer, lr_model, label_decoder = self.model.stages
        prediction = _predict_class(lr_model, unwrap_udt("slots")["indices"])
        scored = vectorizer.transform(df).withColumn("_verdict", prediction)
        return scored.select(
            *(name for name in df.columns if name != "terms"),
            get(lit(label_decoder.getLabels()), "_verdict.class_no").alias("predicted"),
            # Round because further digits depend on task completion order during training.
            F.round("_verdict.probability", 6).alias("confidence"),
        )


def _predict_class(
    lr_model: LogisticRegressionModel, feature_indices: Column
) -> Column:
    """Predict `class_no` and its `probability` from the indices of a row's non-zero features.

    Only the weights of those features are looked up. With a sparse coefficient matrix, the model's
    own `transform` scans all weights for each row, which is O(rows * vocabulary size).
    """
    weights = lr_model.coefficientMatrix.toArray()
    # The intercept is infinite when there is only one class.
    intercepts = np.nan_to_num(lr_model.interceptVector.toArray())

    @arrow_udf("class_no int, probability double")
    def predict_batch(batch: pa.Array) -> pa.Array:
        indices = batch.flatten().to_numpy()
        row_ids = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        sums = [
            np.bincount(row_ids, class_coefs[indices], len(batch))
            for class_coefs in weights
        ]
        margins = np.column_stack(sums) + intercepts
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        predictions = margins.argmax(axis=1).astype(np.int32), 1 / exp_margins.sum(
            axis=1
        )
        return pa.StructArray.from_arrays(predictions, ["class_no", "probability"])

    return predict_batch(feature_indices)
