from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from cotista.llm import queries
from cotista.llm.chain_crf import ChainPosteriors
from cotista.llm.language_id import fit_language_model
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_raw_rows,
)
from tests.support import collect_sorted_rows


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    token_ids = rng.integers(5, size=lengths.sum())
    posteriors = np.zeros((len(token_ids), 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for positions in np.split(np.arange(len(token_ids)), np.cumsum(lengths)[:-1]):
        weights = {
            path: np.exp(
                sum(
                    scores[token_id, label]
                    for token_id, label in zip(token_ids[positions], path)
                )
                + sum(transitions[label_pair] for label_pair in pairwise(path))
            )
            for path in product(range(3), repeat=len(positions))
        }
        total = sum(weights.values())
        log_partition += np.log(total)
        for path, weight in weights.items():
            for index in zip(positions, path):
                posteriors[index] += weight / total
            for label_pair in pairwise(path):
                transition_counts[label_pair] += weight / total
    chains = ChainPosteriors(scores, token_ids, lengths, transitions)
    assert chains.posteriors() == pytest.approx(posteriors)
    assert chains.expected_transitions() == pytest.approx(transition_counts)
    assert chains.log_partition() == pytest.approx(log_partition)


def test_detects_language_switches_and_handles_edge_cases(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 15)
    ]
    uninformative_rows = [
        (90, None, "dd"),
        (91, "12 34", "dd"),
        (92, generate_text(92), None),
        *[rows[0]] * 30,
    ]
    model = fit_language_model(create_documents_df(spark, [*rows, *uninformative_rows]))
    assert model.languages == ("aa", "bb", "cc")
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()

    multilingual_text = f"{generate_text(70, 8)} 42 {generate_text(71, 3)} {generate_text(72, 30, 'cc')} {generate_text(73, 6, 'bb')}"
    late_majority_text = (
        f"{generate_text(74, 5_000, 'aa')} {generate_text(75, 15_000, 'bb')}"
    )
    texts = [
        multilingual_text,
        late_majority_text,
        "ung" * 50_000,
        "梦",
        None,
        "",
        "1 + 2 ́",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    predictions = [
        row
        for _, row in collect_sorted_rows(
            docs_df.select("doc_id", model.identify("text"))
        )
    ]
    assert predictions[0].spans == [("aa", 0, 12), ("cc", 12, 30), ("bb", 42, 6)]
    assert [row.lang for row in predictions[:3]] == [
        "cc",
        "bb",
        "bb",
    ] and 0.5 < predictions[0].score < 0.8
    assert predictions[3].lang in SYLLABLES and 0 < predictions[3].score <= 1
    assert predictions[4:] == [("und", 0.0, [])] * 3


@pytest.mark.parametrize("rows", [[], [(1, "no label", None)]])
def test_predicts_undetermined_without_labeled_data(spark, rows):
    docs_df = create_documents_df(spark, rows)
    predictions_df = docs_df.select(fit_language_model(docs_df).identify("text"))
    assert collect_sorted_rows(predictions_df) == [(("und", 0.0, []),)] * len(rows)


def test_accuracy_on_held_out_stored_documents(spark, tiny_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_raw_rows(tiny_dir, "documents")
    }
    predictions = queries.document_languages(spark, tiny_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )
