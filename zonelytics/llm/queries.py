"""Queries that run each corpus operator with production settings on its full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.llm.backoff import backoff_scores
from zonelytics.llm.bpe import encode_texts
from zonelytics.llm.decontamination import find_contamination
from zonelytics.llm.exact_dedup import find_duplicate_groups
from zonelytics.llm.html.extraction import extract_main_text, fit_extractor
from zonelytics.llm.language import LanguageIdentifier, fit_identifier
from zonelytics.llm.quality import fit_classifier
from zonelytics.llm.repeats import remove_repeats
from zonelytics.llm.simhash import near_duplicate_components
from zonelytics.llm.texts import utf8
from zonelytics.llm.token_counts import count_tokens
from zonelytics.llm.vocabularies import read_piece_scores, resolve_tokenizer_path
from zonelytics.operators.joins import join_lookup
from zonelytics.sources.datasets import dataset_path

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(sf_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, which is excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document, for sizing a training run."""
    piece_scores = read_piece_scores(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return count_tokens(read_table(spark, sf_dir, "documents"), piece_scores).select(
        "doc_id", "n_pre_tokens", "n_tokens"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near-duplicates."""
    components = near_duplicate_components(read_table(spark, sf_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels outside the holdout split."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )
    model = fit_classifier(docs, join_lookup(docs, labels, ["doc_id"], salts=1))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the documents outside the holdout split."""
    return fit_identifier(docs.filter(~is_held_out()))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted language and its probability for each document."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = train_language_identifier(docs).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return backoff_scores(read_table(spark, sf_dir, "documents"))


def tokenize_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    return encode_texts(
        docs, resolve_tokenizer_path(BPE_RANKS_FILE), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded text, for auditing the round trip."""
    return tokenize_with_digests(read_table(spark, sf_dir, "documents")).drop(
        "token_ids"
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, and a count and digest of matched items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining bytes."""
    n_bytes = F.octet_length(utf8("text")).cast("bigint")
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace differences."""
    return find_duplicate_groups(read_table(spark, sf_dir, "documents"))
