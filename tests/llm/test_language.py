import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from streetledger.llm import language, queries
from streetledger.llm.frames import sample_training_data
from streetledger.llm.linear import Ftrl, SparseRows, fit_temperature, softmax
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import assert_same_rows, collect_tuples

# Alphabets of two synthetic languages.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl"}


def make_labelled_rows(rows_per_language: int) -> list[tuple]:
    return [
        (n, generate_text(n, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(rows_per_language)
    ]


def test_counts_character_ngrams_per_text():
    texts = ["Abab, ab!", "", "12 ?", "É", "x y"]
    counts = language.count_ngrams([text.encode() for text in texts])
    for row, normalized in enumerate([" abab ab ", "", "", " é ", " x y "]):
        ngrams = Counter(
            normalized[start : start + n]
            for n in range(1, 5)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(counts.take(np.array([row])).values) == sorted(ngrams.values())


def test_document_frequencies_cover_all_documents(documents):
    idf = language.compute_idf(documents([*[(1, "a a a")] * 6, (2, "b"), (3, None)]))
    assert sorted(set(np.round(9 / np.exp(idf - 1) - 1))) == [0, 1, 6, 7]


def test_ftrl_learns_informative_features_and_zeroes_noise_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=900)
    columns = np.stack([labels, rng.integers(3, 200, size=900)], axis=1).ravel()
    examples = SparseRows(np.arange(0, 1801, 2), columns, np.ones(1800, np.float32))
    weights = Ftrl(l1=1.0).fit(examples, labels, 3, 200)
    assert (examples.scores(weights).argmax(axis=1) == labels).all()
    assert (weights[:, 3:] == 0).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_training_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(
    documents,
):
    rows = [(n, f"text {n % 900}", "rare" if n < 5 else "common") for n in range(1_000)]
    labelled_df = documents(rows).select("text", col("lang").alias("label"))
    sample = sample_training_data(labelled_df, 100)
    assert (
        70 < len(set(sample)) == len(sample) <= 100
        and Counter(label for label, _ in sample)["rare"] == 5
    )
    assert sample == sample_training_data(labelled_df.repartition(5), 100)


def test_duplicates_do_not_reduce_per_label_sample_size(documents):
    def sample_rows(rows: list[tuple]) -> list[tuple]:
        return sample_training_data(
            documents(rows).select("text", col("lang").alias("label")), 100
        )

    rows = [(n, f"{lang} {n}", lang) for lang in "ab" for n in range(200)]
    sample = sample_rows(rows + rows[:1] * 10_000)
    assert Counter(label for label, _ in sample)["a"] > 35 and sample == sample_rows(
        rows
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir, corpus):
    true_labels = dict(collect_tuples(corpus.documents.select("doc_id", "lang")))
    rows = collect_tuples(queries.identify_languages(spark, sample_dir))
    assert len(rows) == len(true_labels)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    is_correct, scores = zip(
        *(
            (true_labels[doc_id] == lang, score)
            for doc_id, held_out, lang, score in rows
            if held_out
        )
    )
    assert (
        np.mean(is_correct) > 0.95 and abs(np.mean(scores) - np.mean(is_correct)) < 0.04
    )


def test_prediction_handles_edge_cases_and_does_not_truncate_long_text(documents):
    long_text = (
        f"{generate_text(1, 5_000, ALPHABETS['aa'])} {generate_text(2, 30_000, 'ijkl')}"
    )
    docs = documents(
        [
            *make_labelled_rows(30),
            *EDGE_CASE_ROWS,
            (1, None, "cc"),
            (2, "", "aa"),
            (3, "12 34!"),
            (4, long_text),
        ]
    )
    identifier = language.train_identifier(docs)
    predictions = {
        text: tuple(prediction)
        for text, prediction in docs.select(
            "text", identifier.predict(docs.text)
        ).collect()
    }
    assert {
        text for text, prediction in predictions.items() if prediction == ("und", 0)
    } == {None, "", EDGE_CASE_ROWS[2][1], "12 34!"}
    assert (
        predictions[long_text] != identifier._predict([long_text[:20_000].encode()])[0]
    )
    assert all(
        lang in ("aa", "bb", "und") and 0 <= score <= 1
        for lang, score in predictions.values()
    )


def test_filter_keeps_only_requested_languages_and_preserves_columns(documents):
    rows = make_labelled_rows(30)
    identifier = language.train_identifier(documents(rows))
    docs = documents([*rows, (1, None), (2, "...")])
    assert_same_rows(language.filter_by_language(docs, identifier), documents(rows))
    assert_same_rows(
        language.filter_by_language(docs, identifier, ["aa"]), documents(rows[:30])
    )


def test_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    documents,
):
    docs = documents([(1, "words"), (2, "123"), (3, None)])
    identifier = language.train_identifier(docs)
    assert collect_tuples(
        docs.select(identifier.predict(docs.text).lang_pred).distinct()
    ) == [("und",)]
    assert collect_tuples(
        language.filter_by_language(docs, identifier).select("doc_id")
    ) == [(1,)]
    assert (
        language.filter_by_language(
            documents([]), language.train_identifier(documents([]))
        ).collect()
        == []
    )
