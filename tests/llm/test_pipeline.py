import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import write_data_dir, documents, edge_case_rows, generate_text
from tickmart.llm import queries

GOOD_DOCS = [(n, generate_text(n, 120)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 120).upper().replace(" ", "!! ")) for n in range(40, 60)
]
# This access key is fake.
TEXT_WITH_SECRET = generate_text(73, 120) + " AKIA" + "Q7X2" * 4
INJECTED_DOCS = [
    (70, GOOD_DOCS[1][1]),
    (71, GOOD_DOCS[2][1] + " ba"),
    (72, generate_text(500, 120)),
    (73, TEXT_WITH_SECRET),
]


@pytest.fixture
def folder(tmp_path):
    labelled_ids = range(10, 55)
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(n < 40) for n in labelled_ids],
        "toxic": [0] * len(labelled_ids),
    }
    items = pa.table({"item_id": [1], "text": [generate_text(500, 30)]})
    return write_data_dir(
        tmp_path,
        GOOD_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
        labels=pa.table(labels),
        benchmark=items,
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    decoded_text = queries.load_tokenizer().decode(F.col("token_ids")).cast("string")
    expected = [*GOOD_DOCS, (73, generate_text(73, 120) + " [REDACTED]")]
    assert_same_rows(
        result_df.filter("round_trips").select("doc_id", decoded_text), expected
    )


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, function):
    result_df = function(spark, documents(spark, edge_case_rows()), folder)
    ids = [row.doc_id for row in result_df.collect()]
    if name == "quality":
        assert [ids.count(doc_id) for doc_id in (903, 906, 907)] == [1, 2, 2]
    else:
        assert len(ids) == (8 if name == "near_duplicates" else len(edge_case_rows()))
    assert name == "tokenization" or result_df.columns == corpus_pipeline.OUTPUT_COLUMNS
    assert function(spark, documents(spark, []), folder).collect() == []
