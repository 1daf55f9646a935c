"""Tests for the quality and toxicity classifiers. The junk text and abusive words are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cotista.llm import queries
from cotista.llm.fitting import bounded_sample, in_fold, minimise, sigmoid
from cotista.llm.ordinal import SparseRows, fit_cumulative_link
from cotista.llm.quality import fit_quality_model, text_statistics
from cotista.llm.rule_ensemble import fit_rule_ensemble, holds
from cotista.llm.toxicity import fit_severity_model
from tests.llm.corpus import create_documents_df, create_labels_df, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (None, generate_text(1)),
    (902, generate_text(2, 50_000)),
    (903, "x" * 200_000),
]
EDGE_CASE_LABELS = [(None, 1), (901, None), (5000, 1)]


def test_lasso_shrinks_weights_and_produces_exact_zeros():
    target = np.array([3.0, -0.5, -2.0, 0.2])
    l1_penalties = np.array([1.0, 1.0, 1.0, 0.0])
    weights = minimise(
        lambda x: (((x - target) ** 2).sum() / 2, x - target), np.ones(4), l1_penalties
    )
    assert weights == pytest.approx([2, 0, -1, 0.2], abs=1e-3) and weights[1] == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_rows(bounded_sample(spark.range(5000, numPartitions=n), 50))
        for n in (1, 4)
    )
    assert single_partition == multi_partition and len(single_partition) == 50


def test_rule_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(1500) for name in "abc"} for _ in range(2))
    model = fit_rule_ensemble(train, (train["a"] > 0.5) & (train["b"] < 0.4))
    assert len(model.weights) < 25 and " and " in str(model)
    scores = sigmoid(
        model.intercept + sum(w * holds(r, holdout) for r, w in model.weights.items())
    )
    assert (
        np.mean((scores > 0.5) == ((holdout["a"] > 0.5) & (holdout["b"] < 0.4))) > 0.98
    )
    scored_df = spark.createDataFrame(pa.table(holdout)).select(
        model.probability(F.struct(*"abc"))
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(scores)


def test_text_statistics_match_expected_values(spark):
    stats_df = spark.range(1).select(
        text_statistics(F.lit("Go go go!\n\nÉté\t12.\nGo go go!"))
    )
    assert stats_df.first()[0].asDict() == pytest.approx(
        {
            "words": 8,
            "characters_per_word": 28 / 8,
            "words_per_line": 8 / 3,
            "distinct_word_share": 5 / 8,
            "distinct_line_share": 2 / 3,
            "short_word_share": 1,
            "echoed_word_share": 0,
            "stops_per_word": 3 / 8,
            "capital_share": 3 / 28,
            "digit_share": 2 / 28,
            "symbol_share": 2 / 28,
        }
    )


def test_quality_model_filters_junk_and_scores_edge_cases(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", "### ")]
    rows = [(n, transforms[n % 4](generate_text(n, 20 + n))) for n in range(160)]
    docs_df = create_documents_df(spark, [*rows, rows[0], *EDGE_CASE_ROWS])
    labels = [(n, int(n % 4 < 2)) for n in range(120)] + [(0, 0), *EDGE_CASE_LABELS]
    model = fit_quality_model(docs_df, create_labels_df(spark, "quality", labels))
    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[900] == scores[901]
    )
    filtered_df = model.keep_good(docs_df, 0.7)
    assert filtered_df.dtypes == docs_df.dtypes and not re.search(
        "Python|Arrow", get_physical_plan(filtered_df)
    )
    expected_ids = [(n,) for n in (0, *range(160)) if n % 4 < 2]
    assert (
        collect_sorted_rows(filtered_df.filter("doc_id < 900"), "doc_id")
        == expected_ids
    )


def test_quality_model_accuracy_on_held_out_documents(spark, small_dir):
    scored_df = queries.quality_scores(spark, small_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, small_dir, "labels"), "doc_id"
    ).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert np.mean([row.predicted for row in rows if row.quality]) > 0.95
    assert np.mean([row.predicted for row in rows if not row.quality]) < 0.35


def test_cumulative_link_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.poisson(0.5, (6000, 3)).astype(float)
    levels = np.searchsorted([-0.5, 1, 3], dense @ [2, -1, 0] + rng.logistic(size=6000))
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights, thresholds = fit_cumulative_link(features, levels, lasso=1.0)
    assert [*weights, *thresholds] == pytest.approx([2, -1, 0, -0.5, 1, 3], abs=0.12)


def test_severity_model_predicts_grades_regardless_of_abuse_position(spark):
    abuse_templates = {0: "", 2: "blorp{} zug", 5: "GRAXX{}! blorp zug"}
    grades = {n: (0, 0, 2, 5)[n % 4] for n in range(200)}
    rows = [
        (n, f"{generate_text(n)} {abuse_templates[grade].format('aeiou'[n % 5])}")
        for n, grade in grades.items()
    ]
    labels_df = create_labels_df(
        spark, "grade", [*grades.items(), (2, 0), *EDGE_CASE_LABELS]
    )
    model = fit_severity_model(
        create_documents_df(spark, [*rows, rows[0], *EDGE_CASE_ROWS]),
        labels_df,
        "grade",
    )
    holdout_rows = [
        (1, f"{generate_text(999, 30_000)} blorpish zug"),
        (2, "Graxxy, blorp zug."),
    ]
    docs_df = create_documents_df(
        spark, [*holdout_rows, *EDGE_CASE_ROWS, EDGE_CASE_ROWS[0]]
    )
    predictions = dict(docs_df.select("doc_id", model.assess("text")).collect())
    assert {doc_id: row.grade for doc_id, row in predictions.items() if row.toxic} == {
        1: 2,
        2: 5,
    }
    assert predictions[900] == predictions[901]
    assert (
        predictions[900].severity
        < 1
        < predictions[1].severity
        < predictions[2].severity
    )
    clean_df = model.keep_clean(docs_df)
    assert (
        clean_df.dtypes == docs_df.dtypes
        and clean_df.count() == len(EDGE_CASE_ROWS) + 1
    )


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = queries.train_severity_model(docs_df, labels_df.filter(~in_fold(0, 4)))
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    holdout_df = docs_df.join(labels_df.filter(in_fold(0, 4)), "doc_id")
    rows = holdout_df.select("toxic", model.assess("text")["toxic"]).collect()
    assert np.mean([predicted for toxic, predicted in rows if toxic]) > 0.7
    assert np.mean([predicted for toxic, predicted in rows if not toxic]) < 0.02


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_models_without_labels_return_neutral_scores(spark, rows):
    docs_df = create_documents_df(spark, rows)
    empty_labels_df = create_labels_df(spark, "mark", [])
    quality = fit_quality_model(docs_df, empty_labels_df, "mark").score("text")
    severity = fit_severity_model(docs_df, empty_labels_df, "mark", tiers=3).assess(
        "text"
    )
    assert collect_sorted_rows(docs_df.select(quality, severity)) == [
        (0.5, (False, 0.0, 0, 0.0))
    ] * len(rows)
