"""Test the corpus pipeline on sample documents with injected cases, and each stage on edge-case and empty input."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from liftcast.llm.tables import read_corpus
from tests.compare import collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

# All of these documents are synthetic, including the email address and card number.
ORIGINAL = generate_prose(20, 600)
PASSAGE = generate_prose(21, 60)
SYNTHETIC_DOCUMENTS = {
    9001: ORIGINAL,
    9002: ORIGINAL,
    9003: f"{ORIGINAL} Finis.",
    9004: f"{generate_prose(22)} {PASSAGE}",
    9005: f"{PASSAGE} {generate_prose(23)}",
    9006: f"{generate_prose(24)} jo@example.org 4111 1111 1111 1111 {generate_prose(25)}",
    9007: generate_prose(26).replace(" ", "### "),
}


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    corpus_df = read_corpus(spark, data_dir).union(
        make_documents_df(spark, SYNTHETIC_DOCUMENTS.items())
    )
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    output_dir = Path(urlparse(packed_df.inputFiles()[0]).path).parents[1]
    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduped, passage_deduped, redacted = (
        dict(collect_tuples(df.where("doc_id > 9000"), "doc_id", "text"))
        for df in stage_dfs
    )
    assert filtered == {
        doc_id: text for doc_id, text in SYNTHETIC_DOCUMENTS.items() if doc_id != 9007
    }
    assert deduped == {
        doc_id: text for doc_id, text in filtered.items() if doc_id not in (9002, 9003)
    }
    assert passage_deduped == deduped | {9005: f" {generate_prose(23)}"}
    assert redacted == passage_deduped | {
        9006: f"{generate_prose(24)} [EMAIL] [CARD] {generate_prose(25)}"
    }
    assert all(df.dtypes == corpus_df.dtypes for df in stage_dfs)
    assert stage_dfs[-1].where("NOT n_chars <=> length(text)").isEmpty()
    assert collect_tuples(packed_df.where("piece = 0"), "doc_id") == collect_tuples(
        stage_dfs[-1], "doc_id"
    )


def test_filtering_stages_handle_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(1)),
        (3, generate_prose(1)),
        (None, generate_prose(2)),
        (None, generate_prose(2)),
        (4, generate_prose(3, 30_000)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_ids, deduped_ids = (
        collect_tuples(stage(spark, docs, ""), "doc_id")
        for _, stage in corpus_pipeline.STAGES[:2]
    )
    assert (filtered_ids, deduped_ids) == (
        [(3,), (3,), (4,), (None,), (None,)],
        [(1,), (3,), (4,), (None,)],
    )


def test_non_filtering_stages_preserve_edge_case_rows(spark, odd_docs):
    docs = odd_docs.unionByName(
        make_documents_df(spark, [(None, generate_prose(2))]), allowMissingColumns=True
    )
    passage_deduped_df, redacted_df, packed_df = (
        stage(spark, docs, "") for _, stage in corpus_pipeline.STAGES[2:]
    )
    assert (
        passage_deduped_df.columns
        == redacted_df.columns
        == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert (
        collect_tuples(redacted_df, "doc_id")
        == collect_tuples(packed_df.where("piece = 0"), "doc_id")
        == collect_tuples(docs, "doc_id")
    )
    lengths = collect_tuples(passage_deduped_df, "doc_id", "n_chars")
    assert lengths[:2] + lengths[-3:] == [
        (-3, None),
        (-2, 0),
        (9, 0),
        (9, 0),
        (None, len(generate_prose(2))),
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, no_docs, stage):
    assert stage(spark, no_docs, "").isEmpty()
