"""Batch vector search over the document stores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.text import has_ascii_word
from zonelytics.models.profiles import zone_profile_text
from zonelytics.operators.approximate_search import approximate_nearest
from zonelytics.operators.vector_search import ExactIndex, explode_ranked_hits
from zonelytics.periods import REPORT_DATE
from zonelytics.retrieval.encoder import SEARCH_DIMENSIONS
from zonelytics.retrieval.grounding import build_grounded_prompts, clean_questions
from zonelytics.retrieval.stores import (
    DocumentStore,
    deduplicate_zone_profiles,
    create_store_from_dataset,
)
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.tables import Table, create_scratch_table

DEFAULT_RESULTS = 8
VENUE_RESULTS = 10
PREVIEW_CHARS = 160


def search_zones(questions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the `n_results` nearest zone documents per question, with name, borough, distance and a preview."""
    preview = F.substring("document", 1, PREVIEW_CHARS).alias("preview")
    index = ExactIndex(
        documents.select("zone_id", "zone_name", "borough", preview, "embedding"),
        "zone_id",
    )
    k = F.coalesce("n_results", F.lit(DEFAULT_RESULTS))
    hits = explode_ranked_hits(
        index.search(
            questions.select("question_id", "n_results", "embedding"), "question_id", k
        )
    )
    distance = F.round("distance", 3).alias("distance")
    return hits.select(
        "question_id",
        "hit_rank",
        "zone_id",
        "zone_name",
        "borough",
        distance,
        "preview",
    )


def search_store(
    store: DocumentStore, questions: DataFrame, k: int = DEFAULT_RESULTS, *columns: str
) -> DataFrame:
    """The `k` nearest stored documents, with their `columns`, of each `question` with an ASCII letter or digit."""
    index = ExactIndex(
        store.searchable().select(store.key, *columns, "embedding"), store.key
    )
    query_embeddings = store.embed(questions.filter(has_ascii_word("question"))).select(
        "question_id", "embedding"
    )
    return explode_ranked_hits(index.search(query_embeddings, "question_id", k))


def build_prompts_from_store(store_path: str, questions: DataFrame) -> DataFrame:
    """Embed each `question` and build a grounded prompt from its nearest documents in the given zone store."""
    store = DocumentStore(Table(questions.sparkSession, store_path), "zone_id")
    cleaned_questions = clean_questions(questions.select("question_id", "question"))
    prompts = build_grounded_prompts(store.embed(cleaned_questions), store.searchable())
    return prompts.select(
        "question_id", "question", "zone_ids", "distances", "context", "prompt"
    )


def search_zone_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest zone documents for each question, using precomputed embeddings."""
    questions = read_dataset(spark, data_dir, "zone_questions")
    return search_zones(questions, read_dataset(spark, data_dir, "zone_documents"))


def _create_zone_store(documents: DataFrame) -> DocumentStore:
    store = DocumentStore(
        create_scratch_table(documents.sparkSession, "zone_store"),
        "zone_id",
        dimensions=SEARCH_DIMENSIONS,
    )
    store.refresh(documents)
    return store


def embed_and_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the zone document text into a new store and return the eight nearest documents per question."""
    store = _create_zone_store(
        read_dataset(spark, data_dir, "zone_documents").select("zone_id", "document")
    )
    return search_store(store, read_dataset(spark, data_dir, "zone_questions"))


def search_zone_profiles(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Build and store zone profiles from the marts, then return the eight nearest profiles per question."""
    store = _create_zone_store(
        deduplicate_zone_profiles(zone_profile_text(spark, data_dir, run_date))
    )
    return search_store(
        store,
        read_dataset(spark, data_dir, "zone_questions"),
        DEFAULT_RESULTS,
        "zone_name",
        "borough",
    )


def prompt_from_refreshed_store(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Refresh the zone store from the marts, then embed each question's text and build its grounded prompt."""
    store = create_store_from_dataset(
        spark, data_dir, "zone_documents", "zone_id", SEARCH_DIMENSIONS
    )
    store.refresh(
        deduplicate_zone_profiles(zone_profile_text(spark, data_dir, run_date)),
        adopt=True,
    )
    return build_prompts_from_store(
        store.table.path, read_dataset(spark, data_dir, "zone_questions")
    )


def approx_venue_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest venue documents per question, avoiding an all-pairs comparison."""
    questions = read_dataset(spark, data_dir, "zone_questions")
    documents = read_dataset(spark, data_dir, "venue_documents")
    return approximate_nearest(
        questions, "question_id", documents, "fsq_place_id", VENUE_RESULTS
    )
