"""Language identification by logistic regression on TF-IDF character n-grams.

Spark computes the document frequency of every hashed n-gram over all labelled documents. The weights are fitted
on a bounded sample of those documents, with a holdout split used for temperature scaling.
"""

import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streetledger.llm.arrays import get_lengths, run_sums, iter_batch_slices
from streetledger.llm.frames import sample_training_data
from streetledger.llm.linear import Ftrl, SparseRows, fit_temperature, softmax
from streetledger.llm.texts import ROW_BYTES, SLICE_BYTES, fold, map_texts, encode_utf8

UNDETERMINED = "und"
SAMPLE_SIZE = 2_000
MIN_SCORE = 0.65

MAX_NGRAM_SIZE = 4
FEATURE_BITS = 18

_NUM_FEATURES = 2**FEATURE_BITS
_HOLDOUT_INTERVAL = 5
_MAX_EXCERPT_WORDS = 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_ngrams(texts: list[bytes]) -> SparseRows:
    """Count hashed letter n-grams for one slice of texts. A text with no letters produces an empty row."""
    codepoints, offsets = fold(texts, np.strings.isalpha)
    lengths = np.diff(offsets)
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    # N-grams that belong to no text are counted in a trailing sentinel row.
    sentinel_key = len(texts) << FEATURE_BITS
    row_keys[offsets[:-1][lengths == 1]] = sentinel_key
    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    cell_keys = []
    for ngram_size in range(1, MAX_NGRAM_SIZE + 1):
        hashes = (hashes[:-1] + codepoints[ngram_size - 1 :]) * _HASH_MULTIPLIER
        cell_keys.append(hashes >> (32 - FEATURE_BITS) | row_keys[: len(hashes)])
        row_keys[np.maximum(offsets[1:] - ngram_size, offsets[:-1])] = sentinel_key
    counts = SparseRows.counting(np.concatenate(cell_keys), len(texts), FEATURE_BITS)
    return SparseRows(
        counts.offsets,
        counts.columns[: counts.offsets[-1]],
        counts.values[: counts.offsets[-1]],
    )


def _iter_ngram_counts(texts: list[bytes]) -> Iterator[SparseRows]:
    return (
        count_ngrams(texts[batch_slice])
        for batch_slice in iter_batch_slices(
            get_lengths(texts) + ROW_BYTES, SLICE_BYTES
        )
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    values = (1 + np.log(counts.values)) * idf.take(counts.columns)
    norms = np.sqrt(run_sums(values**2, counts.offsets))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every feature, pre-aggregating within each partition."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            frequencies[_NUM_FEATURES] += len(batch)
            for counts in _iter_ngram_counts(batch["text"].to_pylist()):
                np.add.at(frequencies, counts.columns, 1)
        nonzero_indices = np.flatnonzero(frequencies)
        yield pa.record_batch(
            {"feature": nonzero_indices, "documents": frequencies[nonzero_indices]}
        )

    partial_counts = documents.select(
        encode_utf8(col("text")).alias("text")
    ).mapInArrow(count_document_frequencies, "feature long, documents long")
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    # The extra last element holds the total document count.
    frequencies = np.zeros(_NUM_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_excerpt(text: bytes) -> bytes:
    """Return a short span of words whose position and length are determined by the text's hash."""
    words, text_hash = text.split(), zlib.crc32(text)
    start = text_hash // _MAX_EXCERPT_WORDS % max(len(words), 1)
    return b" ".join(words[start : start + 1 + text_hash % _MAX_EXCERPT_WORDS])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def _predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        if self.languages:
            features = _tf_idf(count_ngrams(texts), self.idf)
            probabilities = softmax(features.scores(self.weights) / self.temperature)
            labels = probabilities.argmax(axis=1)
            scores = probabilities.max(axis=1)
            for row in np.flatnonzero(np.diff(features.offsets)):
                predictions[row] = self.languages[labels[row]], scores[row]
        return predictions

    def predict(self, text: Column) -> Column:
        """Return a struct of the whole text's most likely language (``lang_pred``) and its probability (``score``).

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically.
        """
        return map_texts(
            self._predict, text, "struct<lang_pred: string, score: double>"
        )


def train_identifier(
    documents: DataFrame, sample_size: int = SAMPLE_SIZE, optimiser: Ftrl = Ftrl()
) -> LanguageIdentifier:
    """Train a language identifier on documents with non-null ``text`` and ``lang``. Other columns are ignored.

    The weights are fitted on at most ``sample_size`` distinct texts, balanced across languages. Each yields two
    examples, the full text and a short excerpt, so that scores are also well calibrated for short texts.
    """
    labelled = documents.select("text", col("lang").alias("label")).dropna()
    sample = sample_training_data(labelled, sample_size)
    if not sample:
        return LanguageIdentifier([], np.empty(0), np.empty(0), 1.0)
    languages = sorted({language for language, _ in sample})
    idf = compute_idf(labelled)
    texts = [example for _, text in sample for example in (text, _sample_excerpt(text))]
    examples = SparseRows.stacking(
        [_tf_idf(counts, idf) for counts in _iter_ngram_counts(texts)]
    )
    labels = np.repeat([languages.index(language) for language, _ in sample], 2)
    is_holdout = np.repeat(np.arange(1, len(sample) + 1) % _HOLDOUT_INTERVAL == 0, 2)
    train_idx = np.flatnonzero(~is_holdout)
    holdout_idx = np.flatnonzero(is_holdout)
    weights = optimiser.fit(
        examples.take(train_idx), labels[train_idx], len(languages), _NUM_FEATURES
    )
    temperature = fit_temperature(
        examples.take(holdout_idx).scores(weights), labels[holdout_idx]
    )
    return LanguageIdentifier(languages, idf, weights, temperature)


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with at least ``min_score``, preserving all columns.

    By default, all of the model's languages are allowed. Rows whose text is null or has no letters are dropped.
    If the model has no languages, all other rows are kept.
    """
    if not identifier.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = set(
        identifier.languages if languages is None else languages
    ) - {UNDETERMINED}
    prediction = identifier.predict(col("text"))
    return documents.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )
