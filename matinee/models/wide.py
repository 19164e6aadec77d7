"""Wide-only model: logistic regression on hashed feature crosses of movie pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast

from matinee.functions.vectors import indicator_vector
from matinee.models.numerics import sigmoid
from matinee.operators.click_inputs import CROSS_BUCKETS, crossed_bucket
from matinee.workspace import materialize


@dataclass(frozen=True)
class WideModel:
    """A fitted wide model, stored as the predicted like probability for each hash bucket."""

    bucket_scores: np.ndarray

    @classmethod
    def fit(
        cls, samples: DataFrame, buckets: int = CROSS_BUCKETS, l2_penalty: float = 2.0
    ) -> WideModel:
        """Fit on sample counts aggregated by bucket and label, so the samples are scanned only once.

        ``l2_penalty`` is the inverse variance of a Gaussian prior on each bucket's weight.
        """
        counts = materialize(
            samples.groupBy(crossed_bucket(buckets).alias("bucket"), "label").count()
        )
        num_samples = counts.agg(F.sum("count")).first()[0]
        if not num_samples:
            return cls(np.full(buckets, 0.5))
        lr = LogisticRegression(
            weightCol="count",
            regParam=l2_penalty / num_samples,
            standardization=False,
            tol=1e-5,
        )
        model = lr.fit(
            counts.withColumn("features", indicator_vector(buckets, array("bucket")))
        )
        return cls(sigmoid(model.intercept + model.coefficients.toArray()))

    def score(
        self, samples: DataFrame, columns: tuple[str, ...] = ("sample_id", "label")
    ) -> DataFrame:
        """Return the given ``columns`` of each sample along with the ``score`` of its hash bucket."""
        buckets = len(self.bucket_scores)
        table = pa.table(
            {"_bucket": np.arange(buckets, dtype=np.int32), "score": self.bucket_scores}
        )
        scores = broadcast(samples.sparkSession.createDataFrame(table))
        return (
            samples.select(*columns, crossed_bucket(buckets).alias("_bucket"))
            .join(scores, "_bucket")
            .drop("_bucket")
        )
