import numpy as np
import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text, read_sample_rows
from tickmart.llm import queries
from tickmart.llm.ordinal import SparseRows, fit_ordinal, trend_scores
from tickmart.llm.quality import fit_quality_model, score_quality


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    features = rng.normal(size=(20_000, 3)).astype(np.float32)
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    sparse_features = SparseRows(
        np.arange(0, 60_001, 3), np.tile([0, 1, 2], 20_000), features.ravel()
    )
    model = fit_ordinal(
        sparse_features, np.array([1, 2, 5, 9])[levels], 3, l1=0, l2=0, steps=200
    )
    assert list(model.grades) == [1, 2, 5, 9]
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)


def test_fit_matches_dense_maximum_likelihood_estimate():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 2)).astype(np.float32)
    levels = np.searchsorted(
        [-0.5, 1.0], features @ [1.0, -2.0] + rng.logistic(size=300)
    )

    def tail_probabilities(params):
        exceedance_probs = 1 / (
            1 + np.exp(params[2:] - (features @ params[:2])[:, None])
        )
        return np.column_stack([np.ones(300), exceedance_probs, np.zeros(300)])

    def log_likelihood(params):
        return np.log(
            -np.diff(tail_probabilities(params))[np.arange(300), levels]
        ).sum()

    best_params = np.array([0.0, 0.0, -1.0, 1.0])
    for step_size in np.repeat([0.1, 0.01, 0.001], 80):
        best_params = max(
            [
                best_params,
                *(best_params + step_size * np.vstack([np.eye(4), -np.eye(4)])),
            ],
            key=log_likelihood,
        )
    sparse_features = SparseRows(
        np.arange(0, 601, 2), np.tile([0, 1], 300), features.ravel()
    )
    model = fit_ordinal(sparse_features, levels, 2, l1=0, l2=0, steps=200)
    assert model.tails(sparse_features) == pytest.approx(
        tail_probabilities(best_params), abs=0.005
    )


def test_query_grades_all_documents_and_filters_by_tail_probability(spark, sample_dir):
    graded_rows = queries.grade_documents(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in graded_rows) == sorted(
        dict(read_sample_rows(sample_dir))
    )
    kept_probs, dropped_probs = (
        [r.tail_probability for r in graded_rows if r.keep == k] for k in (True, False)
    )
    assert max(dropped_probs) < min(kept_probs) and len(kept_probs) > len(dropped_probs)
    assert all(
        2 * row.tail_probability - 1e-6 <= row.expected_grade <= 2
        for row in graded_rows
    )


def test_trend_scores_are_correlation_z_scores():
    rng = np.random.default_rng(1)
    levels = rng.integers(3, size=400)
    features = np.column_stack(
        [rng.random(400) - levels, rng.random(400), np.ones(400)]
    )
    sparse_features = SparseRows(
        np.arange(0, 1_201, 3), np.tile([0, 1, 2], 400), features.ravel()
    )
    expected = [20 * np.corrcoef(column, levels)[0, 1] for column in features.T[:2]]
    assert trend_scores(sparse_features, 10**levels, 3) == pytest.approx(
        [*expected, 0], abs=0.01
    )
    assert not trend_scores(sparse_features, np.zeros(400), 3).any()


def test_predictive_word_outweighs_cooccurring_noise_words(spark):
    def make_text(n):
        return generate_text(n, 300) + " rubbish" * (n % 8 == 0)

    docs_df = documents(spark, [(n, make_text(n)) for n in range(80)])
    model = fit_quality_model(
        docs_df, make_ratings_df(spark, [(n, int(n % 8 > 0)) for n in range(80)])
    )
    held_out_rows = [(n, make_text(n)) for n in range(80, 160)] + [
        (1, generate_text(0, 300) + " " + generate_text(8, 300))
    ]
    scored_rows = score_quality(documents(spark, held_out_rows), model, 1).collect()
    assert all(row.keep == (row.doc_id % 8 > 0) for row in scored_rows)


def test_held_out_scores_increase_with_grade_and_good_documents_are_kept(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs_df = queries.read_table(spark, data_dir, "documents")
    grades_df = queries.read_grades(spark, data_dir)
    model = fit_quality_model(docs_df, grades_df.filter("doc_id % 4 > 0"))
    scored_df = score_quality(
        docs_df.join(grades_df.filter("doc_id % 4 = 0"), "doc_id"), model, queries.GOOD
    )
    by_grade = scored_df.selectExpr(
        "grade", "expected_grade", "int(keep) AS kept"
    ).groupBy("grade")
    _, mean_scores, keep_rates = zip(
        *sorted(by_grade.avg("expected_grade", "kept").collect())
    )
    assert mean_scores[0] + 0.25 < mean_scores[1] < mean_scores[2] - 0.25
    assert max(keep_rates[:2]) < 0.05 and keep_rates[2] > 0.99


def test_scores_edge_case_rows_and_preserves_input_columns(spark):
    good_rows = [(n, generate_text(n, 60)) for n in range(20)]
    junk_rows = [
        (n, generate_text(n, 60).upper().replace(" ", "!! ")) for n in range(20, 40)
    ]
    ratings = [(n, int(n < 20)) for n in range(40)] + [
        (25, 1),
        (None, 0),
        (3, None),
        (77, 5),
    ]
    docs_df = documents(spark, good_rows + junk_rows + edge_case_rows())
    model = fit_quality_model(
        docs_df, make_ratings_df(spark, [*ratings, (900, 0), (907, 1)])
    )
    scored_rows = score_quality(docs_df, model, 1).collect()
    assert list(model.grades) == [0, 1] and len(scored_rows) == 40 + len(
        edge_case_rows()
    )
    assert all(
        0 <= row.expected_grade <= 1 and row["a.b"] == "own" for row in scored_rows
    )
    assert all(row.keep == (row.doc_id < 20) for row in scored_rows[:40])
    assert len({row.tail_probability for row in scored_rows if not row.text}) == 1


def test_max_examples_limits_training_sample(spark):
    docs_df = documents(spark, [(n, generate_text(n, 5)) for n in range(30)])
    model = fit_quality_model(
        docs_df, make_ratings_df(spark, [(n, n) for n in range(30)]), max_examples=4
    )
    assert len(model.grades) == 4


@pytest.mark.parametrize(
    "rated, expected",
    [([], (None, None, True)), ([(1, 3)], (3, 1, True)), ([(1, 0)], (0, 0, False))],
)
def test_handles_single_grade_or_no_ratings(spark, rated, expected):
    docs_df = documents(spark, [(1, "one text")])
    model = fit_quality_model(docs_df, make_ratings_df(spark, rated))
    scored_df = score_quality(docs_df, model, 1)
    assert (
        scored_df.select("expected_grade", "tail_probability", "keep").first()
        == expected
    )
    assert score_quality(documents(spark, []), model, 1).collect() == []
