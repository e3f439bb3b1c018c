"""Test the quality classifier's SVM solver on small examples and its accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from deskpulse.llm import quality
from deskpulse.llm.queries import document_quality, is_held_out, read_table
from tests.checks import assert_rows_equal
from tests.llm.corpora import documents, make_prose, table


def make_junk_text(seed):
    """Generate synthetic low-quality text."""
    return make_prose(seed, 40).upper().replace(" ", "!! ")


def labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int", "text draw label")


def test_svm_finds_maximum_margin():
    examples = [(np.array([0]), np.array([value])) for value in (3.0, 5.0, 1.0, -2.0)]
    weights, bias = quality.fit_linear_svm(
        examples, np.array([1.0, 1, -1, -1]), 1, cost=100.0, tolerance=1e-6
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-4)


def test_svm_solution_is_local_minimum_of_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    targets = np.sign(points[:, 0] + rng.normal(size=80))
    weights, bias = quality.fit_linear_svm(
        [(np.arange(3), point) for point in points], targets, 3, 0.5, 1e-6
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(1 - targets * (points @ params[:3] + params[3]), 0).sum()
        )

    fitted = np.append(weights, bias)
    assert all(
        objective(fitted) <= objective(fitted + step)
        for step in rng.normal(scale=0.01, size=(200, 4))
    )


def test_log_count_ratios_favour_class_containing_feature():
    feature_indices = map(np.array, [[0], [0, 2], [1], [1, 2]])
    ratios = quality.compute_log_count_ratios(
        feature_indices, np.array([True, True, False, False])
    )
    assert ratios[:4] == pytest.approx([np.log(3), -np.log(3), 0, 0])


def test_handles_edge_case_rows(spark):
    training_rows = [
        (n, make_prose(n, 40) if n % 2 else make_junk_text(n)) for n in range(200)
    ]
    edge_case_rows = [
        (500, None),
        (501, ""),
        (None, make_junk_text(502)),
        (503, make_prose(503, 100_000)),
        *[(504, make_junk_text(504))] * 2,
    ]
    corpus_df = documents(
        spark, training_rows + edge_case_rows, "score features label draw"
    )
    labels_df = labels(
        spark,
        [(n, n % 2) for n in range(200)]
        + [(None, 1), (500, None), (0, 0), (999, 1), (501, 7)],
    )
    model = quality.train(corpus_df, labels_df)

    scores = dict(quality.score(corpus_df, model).select("doc_id", "score").collect())
    assert 0 <= scores[500] == scores[501] <= 1
    assert max(scores[None], scores[504]) < 0.3 < scores[503]
    filtered_df = quality.filter_by_quality(corpus_df, model, 0.3).filter("text != ''")
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(n, "extra") for n in [*range(1, 200, 2), 503]],
    )


@pytest.mark.parametrize("bound", [{"max_examples": 4}, {"max_entries": 500}])
def test_training_sample_respects_size_limits(spark, bound):
    corpus_df = documents(spark, [(n, make_prose(n, 40)) for n in range(50)])
    labels_df = labels(spark, [(n, 1) for n in range(50)])
    assert (
        0 < np.count_nonzero(quality.train(corpus_df, labels_df, **bound).ratios) <= 500
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = quality.train(documents(spark, []), labels(spark, []))
    assert quality.score(
        documents(spark, [(1, "anything")]), model
    ).first().score == pytest.approx(0.5)
    assert quality.score(documents(spark, []), model).collect() == []


def test_per_class_recall_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        document_quality(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.95 for _, recall in recalls), recalls


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(
        document_quality(spark, str(tmp_path)),
        document_quality(spark, sample_dir).collect(),
    )
