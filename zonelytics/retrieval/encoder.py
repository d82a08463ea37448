"""A text encoder based on feature hashing and random projection, requiring no model files.

Texts that share words get similar vectors. Synonyms are not recognized, so for semantic search pass the stores
an `Encode` function that wraps a neural model instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.text import words
from zonelytics.operators.kernels import project_batches

# Maps a text column to an `array<float>` embedding column.
Encode = Callable[[Column], Column]

# Number of hash buckets, which fixes the size of the weight vector regardless of the corpus.
NUM_TERM_BUCKETS = 1 << 19

# At this dimensionality, projection noise very rarely changes the nearest neighbors.
SEARCH_DIMENSIONS = 512


def _hash_terms(text: Column) -> Column:
    """Hash a text into distinct term IDs. Numeric tokens get odd IDs and all other tokens get even IDs."""

    def hash_token(token: Column) -> Column:
        return 2 * F.pmod(
            F.xxhash64(token), F.lit(NUM_TERM_BUCKETS // 2)
        ) + token.rlike("^[0-9]+$").cast("int")

    return F.array_distinct(F.transform(words(F.coalesce(text, F.lit(""))), hash_token))


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts as unit vectors. `weights` holds one byte per term; if omitted, terms are weighted equally."""

    dimensions: int
    weights: bytes | None = None

    @classmethod
    def fit(
        cls, documents_df: DataFrame, text_col: str, dimensions: int
    ) -> TextEncoder:
        """Fit inverse document frequency (IDF) weights. Out-of-vocabulary terms get zero weight.

        Numeric tokens are rare but say little about a text's topic, so they get the minimum weight.
        """
        # Append the sentinel term NUM_TERM_BUCKETS to every document, so its count is the number of documents.
        terms_df = documents_df.select(
            F.explode(
                F.array_append(_hash_terms(F.col(text_col)), NUM_TERM_BUCKETS)
            ).alias("term")
        )
        term_counts = terms_df.groupBy("term").count().toArrow()
        doc_freq = np.zeros(NUM_TERM_BUCKETS + 1)
        doc_freq[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
        idf = np.log1p((doc_freq[NUM_TERM_BUCKETS] - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = np.where(doc_freq > 0, np.ceil(255 * idf / idf.max()), 0)
        weights[1::2] = np.minimum(weights[1::2], 1)
        return cls(dimensions, weights[:NUM_TERM_BUCKETS].astype(np.uint8).tobytes())

    def extended(self, documents_df: DataFrame, text_col: str) -> TextEncoder:
        """Return an encoder that also covers new terms. Existing weights are kept, so earlier vectors stay valid."""
        current_weights = np.frombuffer(self.weights, np.uint8)
        fitted_weights = np.frombuffer(
            self.fit(documents_df, text_col, self.dimensions).weights, np.uint8
        )
        return TextEncoder(
            self.dimensions,
            np.where(current_weights > 0, current_weights, fitted_weights).tobytes(),
        )

    def __call__(self, text: Column) -> Column:
        """Return the text's embedding, or a zero vector if none of its terms has a nonzero weight."""
        dimensions = self.dimensions
        weights = (
            None if self.weights is None else np.frombuffer(self.weights, np.uint8)
        )

        @F.arrow_udf("array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return project_batches(batches, weights, dimensions)

        # Make the column non-nullable, so null filters on it are optimized away instead of running the UDF twice.
        return F.coalesce(embed(_hash_terms(text)), F.array())
