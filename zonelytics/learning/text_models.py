"""Short-text classifiers that predict a venue's category from its name and route a question to a tool."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.clock import midnight
from zonelytics.functions.text import has_ascii_word, words
from zonelytics.models.staging import city_venues
from zonelytics.operators.joins import SizedDataFrame, join_lookup, measure
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize

# Additive smoothing applied to every word count, so that rare words carry little weight.
WORD_SMOOTHING = 3.0

TOOLS = ("metrics", "search")
ROUTER_TRAINING_CUTOFF = date(2026, 9, 1)
CATEGORY_TRAINING_FILES = 80


def _distinct_words(text_col: str) -> Column:
    return F.array_distinct(F.coalesce(words(text_col), F.array()))


@dataclass(frozen=True)
class TextClassifier:
    """Complement naive Bayes (Rennie et al., 2003) over the words of column `text`.

    Training only requires counts, and unlike standard naive Bayes it isn't biased towards majority classes. The model
    is a table with one row per word, listing the classes the word occurs in, so it scales to any number of words and classes.
    """

    text: str
    evidence: SizedDataFrame
    commonest: str | None

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str, label_col: str, default: str | None = None
    ) -> TextClassifier:
        """Train a classifier with one class per value of `label_col`. With no labelled rows, it always predicts `default`."""
        # Append an empty-string sentinel to every document, so its count is the number of documents in the class.
        exploded_words = F.explode(F.array_append(_distinct_words(text_col), "")).alias(
            "word"
        )
        labelled_words = df.select(
            F.col(label_col).cast("string").alias("label"), exploded_words
        ).filter("label IS NOT NULL")
        word_counts = materialize(labelled_words.groupBy("word", "label").count())
        class_stats = measure(
            word_counts.groupBy("label").agg(
                F.expr("sum(count) AS uses"), F.expr("max(count) AS texts")
            )
        )
        (vocab_size,) = word_counts.agg(F.count_distinct("word")).first()
        total_words, total_docs, majority_class = class_stats.frame.selectExpr(
            "zeroifnull(sum(uses))",
            "zeroifnull(sum(texts))",
            "min(struct(-texts, label)).label",
        ).first()

        def complement_log_ratio(
            total_count: Column | int, class_count_col: str
        ) -> Column:
            """Return the smoothed log ratio of the total count to the count outside the class."""
            return F.log(
                (total_count + WORD_SMOOTHING)
                / (total_count - F.col(class_count_col) + WORD_SMOOTHING)
            )

        weights = join_lookup(
            word_counts.filter("word != ''"), class_stats, ["label"]
        ).select(
            "word",
            "label",
            complement_log_ratio(
                F.sum("count").over(Window.partitionBy("word")), "count"
            ).alias("surprise"),
            complement_log_ratio(total_docs, "texts").alias("prior"),
            F.log(total_words - F.col("uses") + WORD_SMOOTHING * vocab_size).alias(
                "per_word"
            ),
        )
        weights_by_word = weights.groupBy("word").agg(
            F.collect_list(F.struct(*weights.columns[1:])).alias("classes")
        )
        return cls(
            text_col,
            measure(weights_by_word),
            default if majority_class is None else majority_class,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the top-scoring class that shares a word with the text, falling back to the majority class."""
        keyed = df.withColumn("_digest", F.md5(F.coalesce(self.text, F.lit(""))))
        distinct_texts = keyed.select("_digest", self.text).distinct()
        exploded_words = distinct_texts.select(
            "_digest", F.explode(_distinct_words(self.text)).alias("word")
        )
        candidates = (
            join_lookup(exploded_words, self.evidence, ["word"])
            .select("_digest", F.posexplode("classes").alias("position", "class"))
            .groupBy("_digest", "class.label", "class.prior", "class.per_word")
            .agg(
                F.sum("class.surprise").alias("surprise"),
                F.count_if(F.col("position") == 0).alias("firsts"),
            )
        )
        known_word_count = F.sum("firsts").over(Window.partitionBy("_digest")) + 1
        scored = candidates.withColumn(
            "score",
            F.round(
                F.expr("surprise + prior") + known_word_count * F.col("per_word"), 9
            ),
        )
        best_labels = scored.groupBy("_digest").agg(
            F.expr("min(struct(-score, label)).label AS _best")
        )
        prediction = F.coalesce("_best", F.lit(self.commonest)).alias(output_col)
        return join_lookup(keyed, best_labels, ["_digest"], "left").select(
            *df.columns, prediction
        )


def fit_router(questions: DataFrame) -> TextClassifier:
    """Train the question router on the questions whose `tool_label` is one of `TOOLS`."""
    labelled = questions.filter(F.col("tool_label").isin(*TOOLS))
    return TextClassifier.fit(labelled, "question", "tool_label", default="search")


def route_questions(
    spark: SparkSession, data_dir: str, training_cutoff: date = ROUTER_TRAINING_CUTOFF
) -> DataFrame:
    """Train the router on labelled questions asked before `training_cutoff`, and predict the tool for the rest."""
    questions = read_dataset(spark, data_dir, "zone_questions").filter(
        has_ascii_word("question")
    )
    is_training = (F.col("asked_at") < midnight(training_cutoff)) & F.col(
        "tool_label"
    ).isin(*TOOLS)
    router = fit_router(questions.filter(is_training))
    routed = router.predict(
        questions.filter(~is_training.eqNullSafe(True)), "predicted_tool"
    )
    return routed.select("question_id", "tool_label", "predicted_tool")


def classify_venue_category(
    spark: SparkSession,
    data_dir: str,
    num_training_files: int = CATEGORY_TRAINING_FILES,
) -> DataFrame:
    """Train on labelled venue names in the first release files, and predict the primary category of all other venues."""
    venues = city_venues(read_dataset(spark, data_dir, "places"), "source_file")
    is_training = F.col("primary_category").isNotNull() & (
        F.col("source_file") < num_training_files
    )
    classifier = TextClassifier.fit(
        venues.filter(is_training), "venue_name", "primary_category"
    )
    classified = classifier.predict(venues.filter(~is_training), "predicted_category")
    return classified.select("venue_id", "primary_category", "predicted_category")
