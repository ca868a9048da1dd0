"""Licence notice detection with a trained paragraph classifier.

Logistic regression on each paragraph's word n-grams predicts a licence family, or ``unknown`` for ordinary prose
and unrecognised notices. The model is trained on augmented notices and on paragraphs sampled from the corpus. A
holdout set calibrates the temperature and the bias of the unknown class. A prediction is confirmed only if the
paragraph also contains most of the bigrams in one of that family's notices.
"""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    get,
    lit,
    transform,
)
from xxhash import xxh3_64_digest

from streetledger.llm.arrays import (
    KeySet,
    get_lengths,
    lengths_to_offsets,
    rolling_hashes,
)
from streetledger.llm.frames import sample_training_data, unwrap_row, wrap_row
from streetledger.llm.license_notices import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    NOTICES,
    NOTICE_PREFIXES,
)
from streetledger.llm.linear import (
    Ftrl,
    SparseRows,
    calibration_loss,
    fit_temperature,
    softmax,
)
from streetledger.llm.texts import map_texts

UNKNOWN = "unknown"
SAMPLE_SIZE = 1_500
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.7

MAX_NGRAM_SIZE = 3

_VARIANTS_PER_NOTICE = 60
_HOLDOUT_INTERVAL = 5
_COLUMN_BITS = 32
_UNKNOWN_BIAS_GRID = np.linspace(-4, 4, 33)
_OPTIMISER = Ftrl(learning_rate=0.5, smoothing=1.0, l1=0.1, l2=0.1, epochs=4)
_FINDINGS_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, template_share: double>>"

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def _hash_words(paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each paragraph's offset into it."""
    hashed_paragraphs = [
        b"".join(map(xxh3_64_digest, paragraph.translate(_NORMALISATION_TABLE).split()))
        for paragraph in paragraphs
    ]
    word_hashes = np.frombuffer(b"".join(hashed_paragraphs), np.uint64)
    return word_hashes, lengths_to_offsets(
        get_lengths(hashed_paragraphs) // word_hashes.itemsize
    )


def _hash_ngrams(sentence: str, ngram_size: int) -> np.ndarray:
    return np.unique(rolling_hashes(_hash_words([sentence.encode()])[0], ngram_size))


class NoticeVocabulary:
    """The word n-grams of known notices, used for feature extraction and template matching."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.classes = [UNKNOWN, *notices]
        sentences = [
            *HARD_NEGATIVES,
            *(notice for family in notices.values() for notice in family),
        ]
        ngram_hashes = [
            _hash_ngrams(sentence, ngram_size)
            for sentence in sentences
            for ngram_size in range(1, MAX_NGRAM_SIZE + 1)
        ]
        self._vocabulary = KeySet(np.unique(np.concatenate(ngram_hashes)))
        self.width = len(self._vocabulary.keys) + 1
        self._templates = [
            np.stack([self._template(notice) for notice in family])
            for family in notices.values()
        ]

    def _template(self, notice: str) -> np.ndarray:
        _, bigram_ids = self._vocabulary.find(_hash_ngrams(notice, 2))
        return np.bincount(bigram_ids, minlength=self.width) / max(len(bigram_ids), 1)

    def features(self, paragraphs: Sequence[bytes]) -> SparseRows:
        """Return binary features marking the known n-grams in each paragraph. The last column is the intercept."""
        word_hashes, offsets = _hash_words(paragraphs)
        cell_keys = [np.arange(len(paragraphs)) << _COLUMN_BITS | self.width - 1]
        for ngram_size in range(1, MAX_NGRAM_SIZE + 1):
            positions, columns = self._vocabulary.find(
                rolling_hashes(word_hashes, ngram_size)
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            cell_keys.append(
                (rows << _COLUMN_BITS | columns)[
                    positions + ngram_size <= offsets[rows + 1]
                ]
            )
        counts = SparseRows.counting(
            np.concatenate(cell_keys), len(paragraphs), _COLUMN_BITS
        )
        return counts._replace(values=np.ones_like(counts.values))

    def template_shares(self, features: SparseRows) -> np.ndarray:
        """Return, per paragraph and class, the highest fraction of any one notice's bigrams found in the paragraph."""
        family_shares = [
            features.scores(templates).max(axis=1) for templates in self._templates
        ]
        return np.stack(
            [np.zeros(len(features.offsets) - 1), *family_shares], axis=1
        ).round(6)


@dataclass(frozen=True)
class LicenseScanner:
    """A trained licence classifier whose weights already include the calibration."""

    wording: NoticeVocabulary
    weights: np.ndarray

    def findings(
        self,
        text: Column,
        separator: str = "\n",
        min_probability: float = MIN_PROBABILITY,
    ) -> Column:
        """Return a finding, including template coverage, for each paragraph classified into a licence family."""

        def classify(texts: list[bytes]) -> list[list[tuple]]:
            split_texts = [text.split(separator.encode()) for text in texts]
            features = self.wording.features(
                [paragraph for paragraphs in split_texts for paragraph in paragraphs]
            )
            probabilities = softmax(features.scores(self.weights))
            matches = np.flatnonzero(
                (probabilities.argmax(axis=1) > 0)
                & (probabilities.max(axis=1) >= min_probability)
            )
            offsets = lengths_to_offsets(get_lengths(split_texts))
            results = [[] for _ in texts]
            for paragraph, shares in zip(
                matches, self.wording.template_shares(features.take(matches))
            ):
                row = np.searchsorted(offsets, paragraph, "right") - 1
                label = probabilities[paragraph].argmax()
                family = self.wording.classes[label]
                results[row].append(
                    (
                        paragraph - offsets[row],
                        family,
                        probabilities[paragraph, label],
                        shares[label],
                    )
                )
            return results

        return map_texts(classify, text, _FINDINGS_SCHEMA)


def _augment_sentence(sentence: str, negatives: Sequence[str], rng: Random) -> str:
    """Randomly drop a word from a long sentence, and randomly add a common prefix, suffix or surrounding text."""
    words = sentence.split()
    if len(words) > 10 and rng.random() < 0.3:
        del words[rng.randrange(len(words))]
    context = [
        rng.choice(choices) if rng.random() < 0.3 else ""
        for choices in (negatives, NOTICE_PREFIXES, NOTICE_SUFFIXES, negatives)
    ]
    return " ".join([*context[:2], *words, *context[2:]])


def _sample_negative_paragraphs(
    documents: DataFrame, vocabulary: NoticeVocabulary, sample_size: int
) -> list[str]:
    """Pick one paragraph from each sampled document, excluding any that resemble a licence notice."""
    sample = sample_training_data(
        documents.select("text", lit(UNKNOWN).alias("label")).dropna(), sample_size
    )
    paragraphs = [
        Random(zlib.crc32(text)).choice(text.split(b"\n")) for _, text in sample
    ]
    negative_mask = (
        vocabulary.template_shares(vocabulary.features(paragraphs)).max(axis=1)
        < MIN_TEMPLATE_SHARE / 2
    )
    return [
        paragraph.decode(errors="replace")
        for paragraph, is_negative in zip(paragraphs, negative_mask)
        if is_negative
    ]


def train_scanner(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    sample_size: int = SAMPLE_SIZE,
) -> LicenseScanner:
    """Train a licence family classifier on ``notices``, with negatives from at most ``sample_size`` documents."""
    vocabulary = NoticeVocabulary(notices)
    rng = Random(0)
    negatives = ["", *_sample_negative_paragraphs(documents, vocabulary, sample_size)]
    labelled = [(0, paragraph) for paragraph in negatives] + [
        (label, _augment_sentence(sentence, negatives, rng))
        for label, sentences in enumerate([["", *HARD_NEGATIVES], *notices.values()])
        for sentence in sentences
        for _ in range(_VARIANTS_PER_NOTICE)
    ]
    examples = vocabulary.features([paragraph.encode() for _, paragraph in labelled])
    labels = np.array([label for label, _ in labelled])
    is_holdout = np.arange(len(labels)) % _HOLDOUT_INTERVAL == 0
    train_idx = np.flatnonzero(~is_holdout)
    holdout_idx = np.flatnonzero(is_holdout)
    weights = _OPTIMISER.fit(
        examples.take(train_idx),
        labels[train_idx],
        len(vocabulary.classes),
        vocabulary.width,
    )

    weights /= fit_temperature(
        examples.take(holdout_idx).scores(weights), labels[holdout_idx]
    )
    scores = examples.take(holdout_idx).scores(weights)
    unknown_one_hot = np.eye(len(vocabulary.classes))[0]
    weights[0, -1] += min(
        _UNKNOWN_BIAS_GRID,
        key=lambda bias: calibration_loss(
            scores + bias * unknown_one_hot, labels[holdout_idx]
        ),
    )
    return LicenseScanner(vocabulary, weights)


def with_licenses(
    documents: DataFrame,
    scanner: LicenseScanner,
    separator: str = "\n",
    min_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Add ``license``, ``licenses`` and the supporting ``findings`` to each document.

    The text is split on ``separator`` and each paragraph is classified. A finding is ``confirmed`` if it covers at
    least ``min_share`` of a template. ``licenses`` lists the confirmed families in order of appearance. ``license`` is
    the most probable one (the first, if tied), or ``unknown`` if none is confirmed, as for null or empty text. Rows
    are classified independently and never dropped. Existing columns with these three names are replaced.
    """
    findings = transform(
        scanner.findings(col("text"), separator),
        lambda finding: finding.withField(
            "confirmed", finding.template_share >= min_share
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    top_findings = F.filter(
        confirmed,
        lambda finding: finding.probability == array_max(confirmed.probability),
    )
    result_cols = {
        "license": coalesce(get(top_findings.family, 0), lit(UNKNOWN)),
        "licenses": array_distinct(confirmed.family),
        "findings": col("findings"),
    }
    return unwrap_row(
        documents.select(wrap_row(), findings.alias("findings")), result_cols
    )
