"""Jobs that ingest raw text files and exchange samples and vectors with other systems.

Jobs that read a delivery accept a ``file_lines`` table or a directory of files; see ``read_delivery``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit, when

from matinee import schemas
from matinee.filesystem import join_path
from matinee.operators.ordering import top_rows_per_key
from matinee.operators.splits import TEST, TRAIN, stack_subsets
from matinee.sources.csv_files import read_csv, write_csv
from matinee.sources.csv_lines import LAYOUTS
from matinee.sources.deliveries import read_delivery
from matinee.sources.published import SnapshotTable
from matinee.sources.tables import read_table, write_table
from matinee.sources.vector_text import parse_vectors, read_vectors, write_vectors
from matinee.workspace import materialize, resolve_output_dir

STORED, DELIVERED = "stored", "delivered"

_RATING_KEY_COLUMNS = ["user_id", "movie_id"]


def ratings_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the ratings feed into ``accepted/ratings.parquet``, quarantining malformed lines under ``rejected``."""
    return _ingest_csv_feed(spark, input_dir, output_dir, "ratings")


def movies_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the movies feed into ``accepted/movies.parquet``, quarantining malformed lines under ``rejected``."""
    return _ingest_csv_feed(spark, input_dir, output_dir, "movies")


def links_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the links feed into ``accepted/links.parquet``, quarantining malformed lines under ``rejected``."""
    return _ingest_csv_feed(spark, input_dir, output_dir, "links")


def ctr_samples_csv_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the CTR samples feed, skipping invalid lines. Null numbers become 0 and null genres empty strings."""
    samples = LAYOUTS["samples"].good_rows(read_delivery(spark, input_dir, "samples"))
    return samples.fillna(0).fillna("").filter(col("label") <= 1)


def samples_csv_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files: int | None = None,
) -> DataFrame:
    """Write the samples as CSV, ``train`` with a header and ``test`` without, and read both back."""
    output_root = resolve_output_dir(spark, output_dir)

    def round_trip_csv(table_name: str, subset: str, header: bool) -> DataFrame:
        samples = read_table(spark, input_dir, table_name)
        write_csv(samples, join_path(output_root, subset), header=header, files=files)
        # CSV files are splittable across tasks only if no field contains a line break.
        concatenated_strings = concat_ws(
            "", *[name for name, dtype in samples.dtypes if dtype == "string"]
        )
        has_line_breaks = (
            samples.filter(concatenated_strings.rlike(r"[\r\n]")).count() > 0
        )
        return read_csv(
            spark,
            join_path(output_root, subset),
            schemas.SAMPLES,
            header=header,
            line_breaks=has_line_breaks,
        )

    return stack_subsets(
        round_trip_csv("training_samples", TRAIN, True),
        round_trip_csv("test_samples", TEST, False),
    )


def embedding_text_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the movie vectors to ``movie_vectors.txt``, then read back and return the exported lines."""
    vectors = read_table(spark, input_dir, "movie_vectors")
    return read_vectors(
        spark,
        write_vectors(vectors, resolve_output_dir(spark, output_dir), "movie_vectors"),
    )


def embedding_text_import(
    spark: SparkSession, input_dir: str, *, size: int = schemas.VECTOR_SIZE
) -> DataFrame:
    """Parse incoming ``id:v1 v2 ...`` lines into vectors, flagging malformed lines."""
    lines = read_delivery(spark, input_dir, "vectors")
    return parse_vectors(lines, size=size).select("line_id", "ok", "movie_id", "emb")


def embedding_store_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming movie vectors into the ``vector_store`` table, which is seeded from ``movie_vectors``.

    For each movie, the last valid incoming line takes precedence, then the existing row, then ``movie_vectors``.
    """
    initial_df = read_table(spark, input_dir, "movie_vectors").withColumn(
        "source", lit(STORED)
    )
    path = join_path(resolve_output_dir(spark, output_dir), "vector_store")
    store = SnapshotTable(spark, path, initial_df.schema)
    incoming_df = parse_vectors(
        read_delivery(spark, delivery_dir or input_dir, "vectors")
    ).filter("ok")
    candidates = (
        incoming_df.select(
            "movie_id",
            "emb",
            lit(DELIVERED).alias("source"),
            lit(0).alias("age"),
            "line_id",
        )
        .unionByName(store.read().withColumn("age", lit(1)), allowMissingColumns=True)
        .unionByName(initial_df.withColumn("age", lit(2)), allowMissingColumns=True)
    )
    store.replace(
        top_rows_per_key(candidates, ["movie_id"], ["age", desc("line_id")], 1)
    )
    return store.read()


def ratings_delivery_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Merge incoming and stored ratings into ``merged_ratings``, keeping the latest per user and movie.

    Timestamp ties are broken in favor of incoming ratings, then the higher rating. The table is seeded from
    ``ratings``. Later runs deduplicate only the keys present in the delivery, so merges are incremental and
    idempotent.
    """
    stored_df = read_table(spark, input_dir, "ratings").withColumn(
        "source", lit(STORED)
    )
    path = join_path(resolve_output_dir(spark, output_dir), "merged_ratings")
    table = SnapshotTable(spark, path, stored_df.schema)
    incoming_df = (
        LAYOUTS["ratings"]
        .good_rows(read_delivery(spark, delivery_dir or input_dir, "ratings"))
        .drop("line_id")
    )
    affected_df = stored_df
    unchanged_df = table.read()
    if table.current_folders():
        incoming_df = materialize(incoming_df)
        incoming_keys = materialize(incoming_df.select(*_RATING_KEY_COLUMNS).distinct())
        affected_df, unchanged_df = (
            table.read().join(incoming_keys, _RATING_KEY_COLUMNS, how)
            for how in ("semi", "anti")
        )
    candidates = affected_df.unionByName(
        incoming_df.withColumn("source", lit(DELIVERED))
    )
    precedence = [desc("ts"), (col("source") == DELIVERED).desc(), desc("rating")]
    table.replace(
        top_rows_per_key(candidates, _RATING_KEY_COLUMNS, precedence, 1)
        .drop("place")
        .unionByName(unchanged_df)
    )
    return table.read()


def _ingest_csv_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    layout = LAYOUTS[feed]
    parsed_df = layout.parse(read_delivery(spark, input_dir, feed))
    parsed_df = materialize(parsed_df.withColumn("line", when(~col("ok"), col("line"))))
    output_root = resolve_output_dir(spark, output_dir)
    write_table(
        parsed_df.filter("ok").select(*layout.schema.names),
        join_path(output_root, "accepted", f"{feed}.parquet"),
    )
    rejected_df = parsed_df.filter("NOT ok").select(
        "line_id", "file_name", "line_no", "line"
    )
    write_table(rejected_df, join_path(output_root, "rejected", f"{feed}.parquet"))
    return parsed_df.select("line_id", "ok", *layout.schema.names)
