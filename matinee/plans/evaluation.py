"""Jobs that evaluate deployed models from the predictions in ``score_log``.

Predictions are deduplicated, and those with a null score or label are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee import reporting
from matinee.operators import metrics
from matinee.sources.tables import read_table


def ctr_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact log loss, accuracy, ROC AUC and PR AUC."""
    return metrics.exact_metrics(_read_predictions(spark, input_dir), by=["model"])


def ctr_auc_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC without ranking its predictions."""
    return metrics.approximate_areas(_read_predictions(spark, input_dir), by=["model"])


def ctr_threshold_curves(
    spark: SparkSession, input_dir: str, *, thresholds: int = metrics.THRESHOLDS
) -> DataFrame:
    """Compute each model's ROC and precision-recall curves at evenly spaced thresholds."""
    return metrics.threshold_curves(
        _read_predictions(spark, input_dir), ["model"], thresholds
    )


def ctr_prediction_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each prediction as a percentage alongside its label, and print the first 12."""
    formatted = metrics.with_readable_prediction(_read_predictions(spark, input_dir))
    report = formatted.select("score_id", "model", "percent_text", "label_text")
    reporting.show(
        "First predictions", report.orderBy("score_id"), metrics.SHOWN_PREDICTIONS
    )
    return report


def _read_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.labeled_predictions(read_table(spark, input_dir, "score_log"))
