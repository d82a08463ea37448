"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then picks the most likely labelling
in which a node is kept only if its parent is. This drops well-written paragraphs in a rejected comment thread
and can keep short lines in an accepted article. Each page is processed in one task, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.html.boosting import BoostedTrees
from zonelytics.llm.html.dom import Forest
from zonelytics.llm.html.features import contains_any, marked_as_article, node_features
from zonelytics.llm.html.layouts import Layout
from zonelytics.llm.texts import annotate, column, iter_rows, utf8

TRAINING_PAGES = 200
TRAINING_LAYOUTS = 1200
TRAINING_NODES_PER_PAGE = 150


def fit_extractor(
    pages: DataFrame,
    html_col: str = "html",
    training_pages: int = TRAINING_PAGES,
    layouts: int = TRAINING_LAYOUTS,
    nodes_per_page: int = TRAINING_NODES_PER_PAGE,
) -> BoostedTrees:
    """Train the model on up to `training_pages` sampled pages plus `layouts` synthetic pages.

    A sampled page is used only if it has a single article element to derive labels from. Each page contributes
    at most `nodes_per_page` evenly spaced nodes. If `pages` is empty, only synthetic pages are used.
    """
    if layouts < 1:
        raise ValueError("training needs at least one generated layout")
    spark = pages.sparkSession
    stride = max(1, pages.count() // max(training_pages, 1))
    hashed_df = pages.select(
        F.xxhash64(column(html_col)).alias("ticket"), utf8(html_col).alias("html")
    )
    sampled_df = (
        hashed_df.filter(F.col("ticket") % stride == 0)
        .distinct()
        .orderBy("ticket")
        .limit(training_pages)
    )
    synthetic_df = spark.range(layouts).select(
        F.col("id").alias("ticket"), F.lit(None).cast("binary").alias("html")
    )
    examples_df = sampled_df.unionByName(synthetic_df).mapInArrow(
        partial(_generate_training_examples, nodes_per_page),
        "ticket bigint, features binary, labels binary",
    )
    _, features, labels = zip(*sorted(iter_rows(examples_df.toArrow().to_batches())))
    labels = np.frombuffer(b"".join(labels), bool)
    return BoostedTrees.fit(
        np.frombuffer(b"".join(features), np.float32).reshape(len(labels), -1), labels
    )


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column containing the article's text blocks in document order, one per line.

    Character references are decoded, whitespace within a block is collapsed, and a line break element ends
    a block. Null, empty and textless pages produce an empty string. Malformed HTML is repaired much as a browser
    would. Rows are processed independently, so duplicate rows get identical results. Long pages are not
    truncated. Empty input returns an empty result. Columns are preserved unless they collide with an added name.
    """
    return annotate(pages, html_col, partial(_extract_text_batch, model), "text string")


def decode_tree(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximises total log-odds, keeping a node only if its parent is kept.

    On a tie the node is dropped. Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def _extract_text_batch(model: BoostedTrees, pages: list[bytes]) -> list[list[str]]:
    forest = Forest(page.decode(errors="replace") for page in pages)
    keep_mask = decode_tree(
        forest.parents, model.log_odds(node_features(forest)).tolist()
    )
    blocks = [text if is_kept else "" for text, is_kept in zip(forest.texts, keep_mask)]
    return [
        [
            "\n".join(filter(None, blocks[root : forest.ends[root]]))
            for root in forest.roots
        ]
    ]


def _generate_training_examples(
    nodes_per_page: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield node features and labels per page. Rows with null `html` use a synthetic layout seeded by `ticket`."""
    for page_key, page in iter_rows(batches):
        if page is None:
            layout = Layout(page_key)
            forest = Forest([layout.html])
            is_main = np.array([text in layout.main_text for text in forest.texts])
        else:
            forest = Forest([page.decode(errors="replace")])
            is_main = marked_as_article(forest)
        if page is None or is_main.any():
            node_ids = (
                np.linspace(0, len(is_main) - 1, min(len(is_main), nodes_per_page))
                .round()
                .astype(int)
            )
            features = node_features(forest)[node_ids]
            labels = contains_any(forest, is_main)[node_ids]
            yield pa.record_batch(
                {
                    "ticket": [page_key],
                    "features": [features.tobytes()],
                    "labels": [labels.tobytes()],
                }
            )
