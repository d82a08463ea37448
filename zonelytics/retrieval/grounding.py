"""Retrieval-augmented generation (RAG) over zone documents."""

from __future__ import annotations

import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.text import format_template, strip_blanks, wording, words
from zonelytics.operators.joins import join_lookup
from zonelytics.operators.vector_search import ExactIndex
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize

# Called once per task to create an LLM client; returns a function that maps a prompt to its completion.
ModelFactory = Callable[[], Callable[[str], str]]

CONTEXT_DOCUMENTS = 6

# Commands that end a chat session and are not treated as questions.
EXIT_COMMANDS = ("quit", "exit")

PROMPT_TEMPLATE = (
    "The zone profiles under Context are your only source. Base your answer on them alone and name the "
    "zones that you draw on. If they fall short of answering the question, say that they do."
    "\n\nContext:\n{context}\n\nQuestion: {question}"
)

NO_EVIDENCE_MESSAGE = "The retrieved zone profiles do not answer this question."

# Ignored when extracting keywords from a question.
STOP_WORDS = (
    "a about am an and are at be by do for from good has have here how i in is it its like me near of on or "
    "some tell the to what where which who with would"
)


def clean_questions(questions: DataFrame) -> DataFrame:
    """Trim the question text and filter out blank questions and exit commands."""
    trimmed = questions.withColumn("question", strip_blanks("question"))
    is_exit_command = F.col("question").rlike(rf"(?i)\A({'|'.join(EXIT_COMMANDS)})\z")
    return trimmed.filter((F.col("question") != "") & ~is_exit_command)


def _retrieve(questions: DataFrame, corpus: DataFrame, k: Column | int) -> DataFrame:
    queries = questions.select(
        "question_id", "question", "embedding", F.lit(k).alias("wanted")
    )
    return (
        ExactIndex(corpus, "zone_id")
        .search(queries, "question_id", F.col("wanted"))
        .drop("wanted")
    )


def build_grounded_prompts(
    questions: DataFrame, documents: DataFrame, k: Column | int = CONTEXT_DOCUMENTS
) -> DataFrame:
    """Return the `prompt`, `context`, and retrieved `zone_ids` and `distances` for each question with an embedding."""
    return (
        _retrieve(questions, documents.select("zone_id", "document", "embedding"), k)
        .withColumn("context", F.array_join("hits.document", "\n\n"))
        .withColumn(
            "prompt",
            format_template(
                PROMPT_TEMPLATE, {name: F.col(name) for name in ("context", "question")}
            ),
        )
        .selectExpr(
            "* EXCEPT (hits)", "hits.zone_id AS zone_ids", "hits.distance AS distances"
        )
    )


def grounded_answers(
    questions: DataFrame,
    documents: DataFrame,
    k: Column | int = CONTEXT_DOCUMENTS,
    model: ModelFactory | None = None,
) -> DataFrame:
    """Return the `answer`, source `zone_ids` and any model `error` for each question with an embedding.

    If no model is given, the answer is extracted verbatim from the documents.
    """
    if model is None:
        answers = _build_extractive_answers(
            _retrieve(questions, _tokenize_documents(documents), k)
        )
    else:
        answers = ask_model(build_grounded_prompts(questions, documents, k), model)
    return answers.select("question_id", "question", "answer", "zone_ids", "error")


def ask_model(
    prompts: DataFrame,
    model: ModelFactory,
    attempts: int = 3,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Add the model's `answer` to each `prompt`, or the last `error` if all attempts fail.

    Prompts are deduplicated, and responses are checkpointed so that later actions don't call the model again.
    """

    def run_inference(batches):
        complete = model()

        def complete_with_retries(prompt: str) -> dict[str, str]:
            for attempt in range(attempts):
                time.sleep(pause_seconds * (2**attempt - 1))
                try:
                    return {"answer": complete(prompt)}
                except Exception as error:
                    error_response = {"error": f"{type(error).__name__}: {error}"}
            return error_response

        schema = pa.schema(dict.fromkeys(("digest", "answer", "error"), pa.string()))
        for batch in batches:
            records = [
                {"digest": row["digest"], **complete_with_retries(row["prompt"])}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    hashed_prompts = materialize(prompts.withColumn("digest", F.sha2("prompt", 256)))
    num_partitions = prompts.sparkSession.sparkContext.defaultParallelism
    distinct_prompts = (
        hashed_prompts.select("digest", "prompt")
        .distinct()
        .repartition(num_partitions, "digest")
    )
    responses = distinct_prompts.mapInArrow(
        run_inference, "digest string, answer string, error string"
    )
    return join_lookup(hashed_prompts, responses, ["digest"]).drop("digest")


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents into words and sentences up front to avoid repeating the work for every question."""
    sentences = F.array_distinct(F.split("document", r"(?<=[.!?])\s+"))
    sentence_structs = F.transform(
        sentences,
        lambda text: F.struct(text.alias("text"), wording(text).alias("wording")),
    )
    topic_tokens = F.array_except(
        words("document"), words(F.concat_ws(" ", "zone_name", "borough"))
    )
    return documents.select(
        "zone_id",
        "zone_name",
        "embedding",
        *(
            F.nullif(wording(name), F.lit("  ")).alias(f"{name}_wording")
            for name in ("zone_name", "borough")
        ),
        F.concat_ws(" ", F.lit(""), topic_tokens, F.lit("")).alias("topics"),
        sentence_structs.alias("parts"),
    )


def _build_extractive_answers(retrieved: DataFrame) -> DataFrame:
    """Quote the full profile of a zone named in the question, or else matching sentences by best keyword overlap.

    Documents in a mentioned borough rank first, but a borough match alone does not count as evidence.
    """
    keywords = F.array_except(
        F.split(F.trim("wording"), " "), F.split(F.lit(STOP_WORDS), " ")
    )
    score_sql = """named_struct(
        'is_named', contains(wording, hit.zone_name_wording) IS TRUE,
        'in_borough', contains(wording, hit.borough_wording) IS TRUE,
        'shared_words', size(filter(keywords, word -> contains(hit.topics, word))))"""
    best_hits_sql = "filter(hits, (hit, at) -> supports[at].is_named OR (supports[at] = best AND best.shared_words > 0))"
    sentences_sql = "filter(hit.parts, part -> best.is_named OR exists(keywords, word -> contains(part.wording, word)))"
    quotes_sql = f"transform(cited, hit -> concat_ws(' ', {sentences_sql}.text, '[' || hit.zone_name || ']'))"
    return (
        retrieved.withColumn("wording", wording("question"))
        .withColumn(
            "keywords",
            F.transform(keywords, lambda word: F.concat(F.lit(" "), word, F.lit(" "))),
        )
        .selectExpr("*", f"transform(hits, hit -> {score_sql}) AS supports")
        .selectExpr("*", "array_max(supports) AS best")
        .selectExpr("*", f"{best_hits_sql} AS cited")
        .withColumn(
            "answer",
            F.when(
                F.size("cited") > 0, F.array_join(F.expr(quotes_sql), "\n")
            ).otherwise(NO_EVIDENCE_MESSAGE),
        )
        .selectExpr("*", "cited.zone_id AS zone_ids", "string(NULL) AS error")
    )


def build_chat_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grounded prompt for each question, using its six nearest zone documents as context."""
    questions = clean_questions(read_dataset(spark, data_dir, "zone_questions"))
    return build_grounded_prompts(
        questions, read_dataset(spark, data_dir, "zone_documents")
    ).drop("zone_ids", "distances")


def generate_grounded_answers(
    spark: SparkSession, data_dir: str, model: ModelFactory | None = None
) -> DataFrame:
    """Answer each question from its retrieved documents, using `model` if given and extractive answers otherwise."""
    questions = clean_questions(read_dataset(spark, data_dir, "zone_questions"))
    return grounded_answers(
        questions, read_dataset(spark, data_dir, "zone_documents"), model=model
    )
