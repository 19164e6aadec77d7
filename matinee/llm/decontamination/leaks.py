"""Detect benchmark leaks by joining documents to items on shared seeds and tiling the candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from matinee.llm.decontamination.seeds import SeedFilter, extract_seed_excerpt
from matinee.llm.decontamination.tiling import Tile, greedy_string_tiling
from matinee.llm.documents import document_key, pack_rows
from matinee.llm.ragged import map_batches
from matinee.operators.skew import join_dimension
from matinee.workspace import materialize, release

# Seeds that occur in more items than this are treated as boilerplate, such as a question template.
_MAX_SEED_FREQUENCY = 16
_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents (``doc_id``, ``text``) for overlap with a ``benchmark`` (``item_id``, ``text``).

    An item has leaked into a document if tiles of at least ``shortest_tile`` words cover ``least_coverage`` of the
    item's words. Tiles may come in any order and from anywhere in the document. Case and punctuation are ignored.

    Null or empty texts and items shorter than one tile never match. Each document row is evaluated on its own
    text, even if its id is null or duplicated; duplicate items count once. Other columns are ignored. An empty
    benchmark leaves all documents clean, and an empty documents DataFrame produces an empty result.
    """

    benchmark: DataFrame
    shortest_tile: int = 4
    least_coverage: float = 0.5

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each item that leaked into a document."""
        _, leaks = self._compare(docs)
        return leaks.select("key.doc_id", "item_id", "coverage", "tiles")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag, leak count ``n_items`` and highest-coverage item.

        Ties are broken by the smallest ``item_id``. A clean document has a null item, a coverage of 0 and no tiles.
        """
        excerpts, leaks = self._compare(docs)
        best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles"))
        leak_stats = leaks.groupBy("document").agg(
            count("*").alias("n_items"), best_match.alias("best")
        )
        return excerpts.join(leak_stats, "document", "left").select(
            "key.doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            coalesce("best.tiles", array()).alias("tiles"),
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all their columns."""
        excerpts, leaks = self._compare(docs)
        contaminated = materialize(leaks.select("key").distinct())
        clean = join_dimension(
            pack_rows(docs, key=document_key()),
            contaminated,
            "key",
            "anti",
            keys_like=excerpts,
        )
        release(excerpts, leaks)
        return clean.select("row.*")

    def _compare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the excerpt of each ``document`` and the leaks. The texts are scanned once and never shuffled."""
        deduped = self.benchmark.select("item_id", "text").distinct()
        item_excerpts = deduped.select(
            "item_id", extract_seed_excerpt("text", self.shortest_tile).alias("of_item")
        )
        items = materialize(
            item_excerpts.withColumn("item", monotonically_increasing_id())
        )
        seeds = items.select(
            "item",
            size("of_item.words").alias("length"),
            posexplode("of_item.seeds").alias("position", "seed"),
        )
        excerpts = materialize(
            docs.select(
                monotonically_increasing_id().alias("document"),
                document_key().alias("key"),
                extract_seed_excerpt(
                    "text", self.shortest_tile, SeedFilter.of(seeds)
                ).alias("of_text"),
            )
        )
        anchors = materialize(self._anchors(seeds))
        pairs = materialize(self._promising_pairs(excerpts, anchors))
        with_texts = pairs.join(excerpts.filter("size(of_text.seeds) > 0"), "document")
        excerpt_pairs = join_dimension(with_texts, items, "item", keys_like=pairs)
        leaks = materialize(
            self._tile(excerpt_pairs).select(
                "document", "key", "item_id", "coverage", "tiles"
            )
        )
        release(items, anchors, pairs)
        return excerpts, leaks

    def _anchors(self, seeds: DataFrame) -> DataFrame:
        """Return the seeds to use as join keys, with the number of words per item ``assumed`` to match without a join.

        A frequent seed would pair every item containing it with every document containing it. An item's frequent
        seeds are excluded from the join if they cannot reach the coverage threshold on their own, since any leak
        must then contain another seed too.
        """
        seed_counts = seeds.groupBy("seed").agg(count_distinct("item").alias("sharers"))
        is_frequent = col("sharers") > _MAX_SEED_FREQUENCY
        gap = col("position") - lag("position").over(
            Window.partitionBy("item", is_frequent).orderBy("position")
        )
        annotated = join_dimension(seeds, seed_counts, "seed").withColumn(
            "newly_covered",
            when(is_frequent, least(gap, lit(self.shortest_tile))).otherwise(0),
        )
        totals = annotated.withColumn(
            "shared_words", F.sum("newly_covered").over(Window.partitionBy("item"))
        )
        can_prune = col("shared_words") / col("length") < self.least_coverage
        assumed = when(can_prune, col("shared_words")).otherwise(0)
        return totals.filter(~(is_frequent & can_prune)).select(
            "seed", "item", "length", assumed.alias("assumed")
        )

    def _promising_pairs(self, excerpts: DataFrame, anchors: DataFrame) -> DataFrame:
        seeds = excerpts.select(
            "document", explode(array_distinct("of_text.seeds")).alias("seed")
        )
        hits = (
            join_dimension(seeds, anchors, "seed", "inner")
            .groupBy("document", "item", "length", "assumed")
            .count()
        )
        max_covered = col("assumed") + self.shortest_tile * col("count")
        return hits.filter(max_covered / col("length") >= self.least_coverage).select(
            "document", "item"
        )

    def _tile(self, candidates: DataFrame) -> DataFrame:
        min_length = self.shortest_tile

        def words_by_position(excerpt: pa.StructScalar) -> dict[int, int]:
            return dict(
                zip(excerpt["positions"].as_py(), excerpt["words"].as_py(), strict=True)
            )

        def tile_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                pairs = (
                    (
                        words_by_position(row["of_item"]),
                        words_by_position(row["of_text"]),
                    )
                    for row in batch
                )
                yield pa.array(
                    [
                        greedy_string_tiling(item, text, min_length)
                        for item, text in pairs
                    ],
                    _TILES_TYPE,
                )

        tiles_type = "array<struct<item_word: int, text_word: int, length: int>>"
        tiled = candidates.withColumn(
            "tiles", map_batches(tile_batches, tiles_type, struct("of_item", "of_text"))
        )
        covered_words = aggregate(
            "tiles.length", lit(0), lambda total, length: total + length
        )
        coverage = covered_words / size("of_item.words")
        return tiled.withColumn("coverage", coverage).filter(
            col("coverage") >= self.least_coverage
        )
