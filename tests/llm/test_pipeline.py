import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

import corpus_pipeline
from streetledger.llm.tables import DOCUMENTS
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.comparing import collect_tuples


def test_each_stage_removes_only_its_injected_case(spark, frame, corpus, sample_dir):
    passage = generate_text(100, 60)
    benchmark_text = corpus.benchmark.first().text
    clean_texts = {n: generate_text(n, 80) for n in range(10)} | {
        10: generate_text(10, 3_000),
        11: f"{generate_text(11, 80)} {passage}",
    }
    injected_texts = {
        20: "1234 !!",
        21: f"{clean_texts[10]} more",
        22: f"{passage}\n{generate_text(22, 80)}",
        23: f"{generate_text(23, 80)} {benchmark_text}",
    }
    texts = clean_texts | injected_texts
    rows = [
        {"doc_id": n, "text": text, "lang": "xx", "n_chars": len(text)}
        for n, text in texts.items()
    ]
    docs = frame(DOCUMENTS.schema, *rows)
    for (_, stage), (doc_id, remaining_text) in zip(
        corpus_pipeline.STAGES,
        {20: "", 21: "", 22: generate_text(22, 80), 23: ""}.items(),
    ):
        result_df = stage(spark, docs, sample_dir)
        assert result_df.dtypes == docs.dtypes
        docs = spark.createDataFrame(result_df.toArrow())
        texts = {
            n: text for n, text in (texts | {doc_id: remaining_text}).items() if text
        }
        assert dict(collect_tuples(docs.select("doc_id", "text"))) == texts
    assert docs.filter(col("n_chars") != length("text")).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(*row, "xx") for row in EDGE_CASE_ROWS]], ids=["empty", "odd"]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, documents, sample_dir, name, rows
):
    docs = documents(rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert {doc_id for doc_id, *_ in collect_tuples(result_df)} >= {
        doc_id for doc_id, text, _ in rows if len(text or "") > 50
    }


def test_pipeline_packs_most_sample_documents_without_duplicates(
    spark, sample_dir, corpus
):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, sample_dir).select("doc_id")
        )
    }
    canonical_ids = {
        doc_id
        for _, doc_id in collect_tuples(
            corpus.documents.groupBy("text").agg(F.min("doc_id"))
        )
    }
    assert packed_ids < canonical_ids and len(packed_ids) > 0.85 * len(canonical_ids)
