"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013) and elastic-net regularisation, which drives
most weights to zero. Temperature scaling, fitted on a held-out calibration set, converts the logits into
calibrated probabilities (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrays import HASH_MULTIPLIER_32
from zonelytics.llm.texts import annotate, column, unused_column_name
from zonelytics.llm.tfidf import Example, SparseVector, Tfidf
from zonelytics.operators.joins import join_lookup, measure

UNDETERMINED = "und"
TRAINING_ROWS = 4000
MIN_CONFIDENCE = 0.5

_MAX_NGRAM_SIZE = 3
_TERM_BITS = 18
_CALIBRATION_INTERVAL = 8
_IS_LETTER = np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-weight learning rate is alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], languages: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train the model and return the terms with a non-zero weight, along with their per-language weights."""
        seen = np.zeros(1 << _TERM_BITS, bool)
        for example in examples:
            seen[example.terms] = True
        term_to_row = np.cumsum(seen) - 1
        label_to_index = {language: i for i, language in enumerate(languages)}
        z_acc, n_acc = np.zeros((2, seen.sum(), len(languages)), np.float32)
        for label, terms, values in list(examples) * self.epochs:
            rows = term_to_row[terms]
            z = z_acc.take(rows, axis=0)
            n = n_acc.take(rows, axis=0)
            weights = self._weights(z, n)
            errors = _softmax(values @ weights)
            errors[label_to_index[label]] -= 1
            gradients = np.outer(values, errors)
            n_acc[rows] = new_n = n + gradients**2
            z_acc[rows] = (
                z + gradients - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
        weights = self._weights(z_acc, n_acc)
        is_nonzero = weights.any(axis=1)
        return np.flatnonzero(seen)[is_nonzero], weights[is_nonzero]

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. `row_of` maps each term to its row in `weights`; zero-weight terms share one all-zero row."""

    languages: list[str]
    tfidf: Tfidf
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language `lang_pred` and its probability `score`, breaking ties alphabetically.

        Null texts and texts without letters get `und` and 0, as does every row if the training set was empty.
        Long texts are not truncated, and empty input gives empty output. Existing columns are preserved unless
        they share a name with an output column. Duplicate rows get identical results.
        """
        return annotate(
            docs,
            text_col,
            lambda texts: zip(*self.identify(texts)),
            "lang_pred string, score double",
        )

    def keep_identified(
        self,
        docs: DataFrame,
        text_col: str = "text",
        min_confidence: float = MIN_CONFIDENCE,
    ) -> DataFrame:
        """Filter to rows that contain letters and whose top language probability is at least `min_confidence`.

        If the model has no languages, only texts without letters are dropped.
        """

        def compute_mask(texts: list[bytes]) -> list[list[bool]]:
            if not self.languages:
                return [[len(terms) > 0 for terms, _ in map(character_grams, texts)]]
            return [
                [
                    lang != UNDETERMINED and prob >= min_confidence
                    for lang, prob in self.identify(texts)
                ]
            ]

        mask_col = unused_column_name(docs)
        return (
            annotate(docs, text_col, compute_mask, f"{mask_col} boolean")
            .filter(F.col(mask_col))
            .drop(mask_col)
        )

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the predicted language and its probability for each UTF-8 text."""
        return [self._likeliest(*vector) for vector in self.tfidf.vectors(texts)]

    def _likeliest(self, terms: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        if not len(terms) or not self.languages:
            return UNDETERMINED, 0.0
        logits = values @ self.weights.take(self.row_of[terms], axis=0)
        probs = _softmax(logits.astype(np.float64) / self.temperature)
        return self.languages[probs.argmax()], float(probs.max())


def fit_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    training_rows: int = TRAINING_ROWS,
    ftrl_params: FtrlParams = FtrlParams(),
) -> LanguageIdentifier:
    """Fit a language identifier on the rows with a non-null language label.

    Document frequencies use all labelled rows. Weights and temperature are fitted on a deduplicated sample of
    at most `training_rows` rows, balanced across languages so that rare ones are represented.
    """
    labelled = docs.select(
        column(text_col).alias("text"), column(lang_col).cast("string").alias("label")
    )
    labelled = labelled.filter("label IS NOT NULL")
    tfidf = Tfidf.fit(labelled, "text", partial(map, character_grams), 1 << _TERM_BITS)
    label_counts = measure(labelled.groupBy("label").count())
    sample_fraction = training_rows / max(label_counts.rows, 1) / F.col("count")
    examples = tfidf.sample(
        join_lookup(labelled, label_counts, ["label"]), sample_fraction, training_rows
    )

    training, calibration, sample_counts = [], [], {}
    for example in examples:
        sample_counts[example.label] = sample_counts.get(example.label, 0) + 1
        (
            training
            if sample_counts[example.label] % _CALIBRATION_INTERVAL
            else calibration
        ).append(example)
    languages = sorted(sample_counts)
    terms, weights = ftrl_params.fit(training, languages)
    term_to_row = np.zeros(1 << _TERM_BITS, np.int32)
    term_to_row[terms] = np.arange(1, len(terms) + 1)
    weights = np.vstack([np.zeros(len(languages), np.float32), weights])
    logits = np.array(
        [values @ weights[term_to_row[terms]] for _, terms, values in calibration]
    )
    labels = np.array([languages.index(example.label) for example in calibration])
    temperature = fit_temperature(logits, labels) if calibration else 1.0
    return LanguageIdentifier(languages, tfidf, term_to_row, weights, temperature)


def character_grams(text: bytes) -> SparseVector:
    """Return hashed character n-grams weighted by 1 + log(count), or an empty vector if the text has no letters.

    The text is lowercased, and each run of non-letters is collapsed into a single separator.
    """
    codes = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = _IS_LETTER.take(codes)
    if not is_letter.any():
        return np.empty(0, np.int32), np.empty(0)
    codes = (codes * is_letter)[
        is_letter | np.append(True, is_letter[:-1])
    ] + np.uint32(1)
    ngrams = [codes * HASH_MULTIPLIER_32]
    for offset in range(1, _MAX_NGRAM_SIZE):
        ngrams.append((ngrams[-1][:-1] ^ codes[offset:]) * HASH_MULTIPLIER_32)
    terms, counts = np.unique(
        (np.concatenate(ngrams) >> np.uint32(32 - _TERM_BITS)).view(np.int32),
        return_counts=True,
    )
    return terms, 1 + np.log(counts, dtype=np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimises cross-entropy.

    Labels are smoothed with one pseudo-example so that a perfectly classified sample doesn't drive it to zero.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1 / n_classes) / (
        n_examples + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
