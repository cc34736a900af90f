from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    empty_corpus,
    edge_case_corpus,
    generate_text,
)
from tests.support.frames import values
from tests.support.outages import failing_once
from tests.support.shop import write_parquet
from tillhouse.llm.corpus import read_table

CLEAN = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
# Synthetic low-quality documents.
JUNK = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(100, 120)
}
EXACT_DUPLICATES = {
    200 + doc_id: CLEAN[doc_id].replace(" ", "\n") for doc_id in range(10)
}
NEAR_DUPLICATES = {
    300 + doc_id: f"{CLEAN[doc_id]} {generate_text(doc_id + 300, 5)}"
    for doc_id in range(5, 15)
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | JUNK | EXACT_DUPLICATES | NEAR_DUPLICATES
    documents = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK if doc_id % 2]
    write_parquet(
        path / "documents.parquet", "doc_id long, text string, source string", documents
    )
    write_parquet(path / "labels.parquet", "doc_id long, quality int", labels)
    return str(path)


def test_pipeline_chains_stages_and_skips_completed_ones_on_resume(
    spark, folder, tmp_path
):
    with failing_once(corpus_pipeline, "standard_mix"), pytest.raises(OSError):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    with failing_once(corpus_pipeline, "drop_near_duplicates"):
        packed = corpus_pipeline.run(spark, folder, str(tmp_path))

    results = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        values(df, "doc_id") for df in results
    )
    assert filtered_ids == [*CLEAN, *EXACT_DUPLICATES, *NEAR_DUPLICATES]
    assert exact_dedup_ids == [*CLEAN, *NEAR_DUPLICATES]
    assert near_dedup_ids == [*CLEAN]
    assert Counter(doc_id % 3 for doc_id in mixed_ids) == {0: 10, 1: 20, 2: 30}
    assert packed_ids == mixed_ids and "ids" in packed.columns
    input_dtypes = read_table(spark, folder, "documents").dtypes
    assert all(df.dtypes == input_dtypes for df in results[:-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    assert stage(spark, empty_corpus(), folder).isEmpty()
    result = stage(spark, edge_case_corpus(), folder)
    if name == "sequence_packing":
        assert result.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert set(values(result, "doc_id", "text")) <= set(EDGE_CASE_ROWS)
        assert_preserves_columns(result)
