"""Document stores: tables of documents and their embeddings, refreshed by upsert."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.models.profiles import zone_profile_text
from zonelytics.models.staging import stage_venues
from zonelytics.operators.merge import require_unique
from zonelytics.periods import REPORT_DATE
from zonelytics.retrieval.encoder import Encode, TextEncoder
from zonelytics.sources import files
from zonelytics.sources.datasets import create_local_dataframe, read_dataset
from zonelytics.sources.scratch import materialize
from zonelytics.sources.tables import Table, create_scratch_table

log = logging.getLogger(__name__)

STORE_DIMENSIONS = 32


@dataclass(frozen=True)
class DocumentStore:
    """A table with a unique `key`, a `document`, any metadata columns, and the document's `embedding`.

    Unless `encode` is given, the store fits an encoder of size `dimensions` on its documents and persists it in its
    directory, so that questions can later be embedded in the same vector space. `last_refresh` records each row's
    change type in the latest refresh, and `is_searchable` is false while its embedding is externally generated.
    """

    table: Table
    key: str
    encode: Encode | None = None
    dimensions: int = STORE_DIMENSIONS

    def refresh(
        self, documents: DataFrame, prune: bool = False, adopt: bool = False
    ) -> DataFrame:
        """Upsert documents, creating the store if needed. The encoder's embeddings are reused for unchanged text.

        `prune` deletes rows absent from `documents`. `adopt` re-embeds absent rows that have external embeddings.
        Returns one row per key present before or after the refresh, with its current values and its `outcome`:
        `inserted`, `updated`, and either `kept` or `deleted`.
        """
        documents = materialize(documents)
        document_count = require_unique(documents, self.key)
        existing = self.table.read() if self.table.exists() else documents.limit(0)
        defaults = {
            "embedding": F.lit(None).cast("array<float>"),
            "is_searchable": F.lit(False),
        }
        existing = existing.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in existing.columns
            }
        )
        to_reembed = existing.filter(F.lit(adopt) & ~F.col("is_searchable")).join(
            documents, self.key, "left_anti"
        )
        encode = self.encode or self._fit_encoder(
            documents.select("document").union(to_reembed.select("document"))
        )

        value_columns = documents.drop(self.key).columns
        source = documents.select(self.key, F.struct(*value_columns).alias("new"))
        target = existing.select(
            self.key,
            F.struct(*value_columns).alias("old"),
            "embedding",
            "is_searchable",
        )
        change_type_sql = """CASE WHEN new IS NULL THEN 'stale' WHEN old IS NULL THEN 'inserted'
                         WHEN new.document <=> old.document THEN 'unchanged' ELSE 'changed' END"""
        merged = source.join(target, self.key, "left" if prune else "full").withColumns(
            {"row": F.coalesce("new", "old"), "last_refresh": F.expr(change_type_sql)}
        )
        reuse_embedding = F.expr(
            f"last_refresh IN ('stale', 'unchanged') AND is_searchable OR last_refresh = 'stale' AND NOT {adopt}"
        )
        new_embedding = encode(
            F.when(reuse_embedding, "").otherwise(F.col("row.document"))
        )
        refreshed = self.table.replace(
            merged.select(
                self.key,
                "row.*",
                F.when(reuse_embedding, F.col("embedding"))
                .otherwise(new_embedding)
                .alias("embedding"),
                (~reuse_embedding | F.col("is_searchable")).alias("is_searchable"),
                "last_refresh",
            )
        )
        log.info("wrote %d documents to %s", document_count, self.table.path)

        outcome_sql = "decode(last_refresh, 'stale', 'kept', 'inserted', 'inserted', 'updated') AS outcome"
        report = refreshed.selectExpr(
            self.key, outcome_sql, *value_columns, "embedding"
        )
        deleted = existing.join(documents, self.key, "left_anti").selectExpr(
            self.key, "'deleted' AS outcome"
        )
        return (
            report.unionByName(deleted, allowMissingColumns=True) if prune else report
        )

    def searchable(self) -> DataFrame:
        """The stored documents whose vectors can be compared with those of `embed`."""
        return (
            self.table.read()
            .filter("is_searchable")
            .drop("is_searchable", "last_refresh")
        )

    def embed(self, questions: DataFrame) -> DataFrame:
        """Add an `embedding` for each `question` using this store's encoder."""
        return questions.withColumn(
            "embedding", (self.encode or self._stored_encoder())(F.col("question"))
        )

    @property
    def _encoder_table(self) -> Table:
        return Table(self.table.spark, f"{self.table.path}/encoder")

    def _stored_encoder(self) -> TextEncoder:
        dimensions, weights = self._encoder_table.read().first()
        return TextEncoder(dimensions, bytes(weights))

    def _fit_encoder(self, documents: DataFrame) -> TextEncoder:
        """Fit or extend the encoder and save it. Stored embeddings remain valid even if the refresh then fails."""
        if self._encoder_table.exists():
            encoder = self._stored_encoder().extended(documents, "document")
        else:
            encoder = TextEncoder.fit(documents, "document", self.dimensions)
        files.claim_output_folder(self.table.spark, self.table.path)
        encoder_df = create_local_dataframe(
            self.table.spark,
            [(encoder.dimensions, encoder.weights)],
            "dimensions int, weights binary",
        )
        self._encoder_table.replace(encoder_df)
        return encoder


def deduplicate_zone_profiles(profiles: DataFrame) -> DataFrame:
    """Keep the first profile in sort order for each `zone_id`, since a zone can appear under several names."""
    first_profile = F.min(F.struct("document", "zone_name", "borough")).alias("first")
    return profiles.groupBy("zone_id").agg(first_profile).select("zone_id", "first.*")


def build_venue_documents(venues: DataFrame) -> DataFrame:
    """Build a one-line `document` for each staged venue from its name, primary category and locality."""
    document = F.concat_ws(", ", "venue_name", F.get("category_labels", 0), "locality")
    return venues.select(
        F.col("venue_id").alias("fsq_place_id"), document.alias("document")
    )


def create_store_from_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    key: str,
    dimensions: int = STORE_DIMENSIONS,
) -> DocumentStore:
    """Create a store seeded with a copy of a document dataset."""
    table = create_scratch_table(spark, dataset)
    table.replace(read_dataset(spark, data_dir, dataset))
    return DocumentStore(table, key, dimensions=dimensions)


def refresh_zone_profiles(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Upsert fresh profiles into the zone store, and return the store. Zones without a profile stay."""
    store = create_store_from_dataset(spark, data_dir, "zone_documents", "zone_id")
    return store.refresh(
        deduplicate_zone_profiles(zone_profile_text(spark, data_dir, run_date))
    ).select(
        F.col("zone_id").cast("string").alias("id"),
        "document",
        "zone_name",
        "borough",
        "embedding",
        "outcome",
    )


def refresh_venue_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a document for each venue into the venue store and delete places that are no longer venues."""
    store = create_store_from_dataset(
        spark, data_dir, "venue_documents", "fsq_place_id"
    )
    return store.refresh(
        build_venue_documents(stage_venues(spark, data_dir)), prune=True
    )
