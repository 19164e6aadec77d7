"""Read and write the settings stored as single-line JSON alongside a saved model or index."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from matinee.filesystem import join_path


def write_settings(
    spark: SparkSession, artifact_dir: str, settings: Mapping[str, Any]
) -> None:
    """Overwrite ``<artifact_dir>/settings`` with ``settings`` serialized as JSON."""
    spark.sql("SELECT ? AS value", [json.dumps(settings)]).write.mode("overwrite").text(
        join_path(artifact_dir, "settings")
    )


def read_settings(spark: SparkSession, artifact_dir: str) -> dict[str, Any]:
    """Load the settings saved by ``write_settings``."""
    return json.loads(
        spark.read.text(join_path(artifact_dir, "settings")).first().value
    )
