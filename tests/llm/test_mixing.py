from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from cotista.llm import queries
from cotista.llm.mixing import mix_sources
from tests.llm.corpus import create_documents_df, reference_tokenize, read_raw_rows
from tests.support import get_physical_plan


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        rate = (budget - sum(targets.values())) / sum(
            weights[name] for name in uncapped_sources
        )
        capped_sources = {
            name
            for name in uncapped_sources
            if rate * weights[name] > max_repeats * sizes[name]
        }
        if not capped_sources:
            return targets | {name: rate * weights[name] for name in uncapped_sources}
        targets |= {name: max_repeats * sizes[name] for name in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def assert_meets_targets(
    decisions: list, rows: list[tuple], repeated_rows: int = 1
) -> None:
    sizes = Counter()
    max_doc_sizes = defaultdict(int)
    sampled_tokens = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(reference_tokenize(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], len(reference_tokenize(text))
        )
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    targets = reference_mixing_targets(sizes, weights, 1.5 * sizes.total(), 2)
    expected = Counter((row[0], len(reference_tokenize(row[1]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in decisions) == expected
    for row in decisions:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.repeats in (0, 1, 2)
        sampled_tokens[row.source] += row.repeats * row.size
    for name, target in targets.items():
        assert (
            abs(sampled_tokens[name] - target)
            <= (repeated_rows * max_doc_sizes[name] + 1) / 2
        )


def make_edge_case_corpus() -> list[tuple]:
    sources = ["hot", "hot", "hot", "B", "a", "é", "", None]
    rows = [(n, "w\t" * (1 + n % 7), None, sources[n % 8]) for n in range(1200)]
    edge_case_rows = [
        (-1, None, None, "void"),
        (-2, "", None, "a"),
        (None, "no id", None, "a"),
    ]
    return [*rows, *rows[:3], *edge_case_rows, (-3, "w " * 50_000, None, "long")]


def test_edge_case_sources_meet_targets_after_multiple_refinements(spark):
    rows = make_edge_case_corpus()
    docs_df = create_documents_df(spark, rows)
    mix = mix_sources(
        docs_df, (5, 2, 1), budget_share=1.5, max_repeats=2, bucket_bits=4
    )
    decisions = mix.decisions().collect()
    mixed_df = mix.apply(docs_df)
    assert_meets_targets(decisions, rows, repeated_rows=2)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter(
        row.doc_id for row in decisions for _ in range(row.repeats)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    assert not re.search("Python|Arrow|Pandas|Sort ", get_physical_plan(mixed_df))


def test_smaller_budget_samples_subset_of_larger_budget(spark):
    docs_df = create_documents_df(spark, make_edge_case_corpus()[:1200])
    weights = {"hot": 3, None: 1}
    mixes = (
        mix_sources(docs_df, weights, share, bucket_bits=4) for share in (0.1, 0.3)
    )
    small_sample, large_sample = (
        mix.decisions().where("repeats > 0").collect() for mix in mixes
    )
    assert {row.doc_id for row in small_sample} < {row.doc_id for row in large_sample}
    sampled_tokens = Counter(
        row.source for row in large_sample for _ in range(row.size)
    )
    assert sampled_tokens == pytest.approx(
        {"hot": 0.3 * 4794 * 0.75, None: 0.3 * 4794 * 0.25}, abs=4
    )


def test_stored_corpus_meets_targets(spark, small_dir):
    decisions = queries.source_mix(spark, small_dir).collect()
    assert_meets_targets(
        decisions,
        [tuple(r.values())[:4] for r in read_raw_rows(small_dir, "documents")],
    )
    assert all(row.taken == row.repeats * row.size for row in decisions)


def test_empty_input_returns_empty_mix(spark):
    assert (
        queries.plan_training_mix(create_documents_df(spark, [])).decisions().isEmpty()
    )
