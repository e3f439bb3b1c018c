"""Test the corpus pipeline on the sample documents plus injected synthetic cases."""

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from deskpulse.llm.queries import read_table
from deskpulse.llm.runtime import stored
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    make_prose,
    load_sample_texts,
)

CONFLICTING_COLUMNS = "score row others removed kept secrets n_bytes"


def test_each_stage_applies_its_transformation(spark, sample_dir):
    base_text = make_prose(1, 300)
    passage = make_prose(2, 51)
    injected = {
        -1: base_text,
        -2: base_text,
        -3: make_near_duplicate(base_text, 0, 2),
        -4: f"{make_prose(4, 200)} <{passage}> {make_prose(5, 200)}",
        -5: f"{make_prose(6, 200)} [{passage}] {make_prose(7, 200)}",
        -6: f"{make_prose(8, 200)} password=made-up-for-this-test",
        -7: make_prose(9, 200).upper().replace(" ", "!! "),
        -8: make_prose(10, 200),
    }
    docs, texts_by_stage = (
        documents(
            spark,
            [*load_sample_texts(spark, sample_dir), *injected.items()],
            CONFLICTING_COLUMNS,
        ),
        [],
    )
    for _, stage in PIPELINE_STAGES[:-1]:
        input_columns, docs = docs.columns, stored(stage(spark, docs, sample_dir))
        rows = docs.collect()
        assert docs.columns == input_columns and {
            value for row in rows for value in row[2:]
        } == {"extra"}
        texts_by_stage.append({row.doc_id: row.text for row in rows})
    filtered, deduplicated, trimmed, masked = texts_by_stage

    assert set(injected) - set(filtered) == {-7}
    assert set(injected) - set(deduplicated) == {-1, -2, -7}
    assert trimmed[-4] == injected[-4].replace(passage, "") and trimmed[-5] == injected[
        -5
    ].replace(passage, "")
    assert masked[-6] == f"{make_prose(8, 200)} [SECRET]"
    assert (masked[-3], masked[-8]) == (injected[-3], injected[-8])
    assert {
        row.doc_id
        for row in PIPELINE_STAGES[-1][1](spark, docs, sample_dir)
        .select("doc_id")
        .collect()
    } == set(masked)


@pytest.mark.parametrize(
    ("stage", "count"),
    list(zip(dict(PIPELINE_STAGES).values(), [5, 4, 5, 5, 5], strict=True)),
)
def test_stages_handle_unlabelled_edge_case_rows(spark, sample_dir, stage, count):
    rows = [(-1, None), (-2, ""), (None, "no id"), (-3, "twice"), (-3, "twice")]
    assert (
        len(
            stage(
                spark, documents(spark, rows, CONFLICTING_COLUMNS), sample_dir
            ).collect()
        )
        == count
    )


def test_handles_empty_input(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert run(spark, str(tmp_path)).collect() == []
