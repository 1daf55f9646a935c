from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cotista.llm import jaccard_join as join_steps
from cotista.llm import queries, set_skipping
from cotista.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    assert_matches_reference_sql,
    create_documents_df,
    reference_tokenize,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_jaccard_join(
    rows: list[tuple], n: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = reference_tokenize(text)
        shingle_sets.append(
            {
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            }
        )
    link_counts, components = [0] * len(rows), list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= threshold * (len(a) + len(b) - overlap):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]

    def get_min_doc_id(label: int) -> int | None:
        ids = [
            row[0]
            for row, row_label in zip(rows, components)
            if row_label == label and row[0] is not None
        ]
        return min(ids, default=None)

    return [
        (row[0], len(shingle_sets[i]), get_min_doc_id(components[i]), link_counts[i])
        for i, row in enumerate(rows)
    ]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            "xyz", k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(1, 80)
    texts = [
        apply_random_edits(generate_text(2, 120), rng, rng.randint(0, 5))
        for _ in range(70)
    ]
    texts += [f"{passage} {generate_text(100 + n, n)}" for n in range(40)]
    texts.append(generate_text(3, 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    long_text = generate_text(4, 30_000)
    texts += [
        long_text,
        apply_random_edits(long_text, rng, 300),
        *[generate_text(5)] * 60,
    ]
    texts += [
        None,
        None,
        "",
        " \t",
        "One",
        "oNE\n",
        "É",
        "é",
        "one two",
        "one  two",
        "a a a a a a a",
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    invalid_id_rows = [
        (None, generate_text(5)),
        (None, generate_text(6)),
        (None, generate_text(6)),
        (700, generate_text(7)),
        (700, generate_text(8)),
    ]
    return [*zip(ids, texts), *invalid_id_rows, *[(701, generate_text(9))] * 2]


@pytest.mark.parametrize(
    "n, threshold, block_shingles", [(4, "0.85", 10_000), (2, "0.3", 500_000)]
)
def test_links_and_components_match_brute_force(spark, n, threshold, block_shingles):
    rows = make_edge_case_corpus()
    joined_df = jaccard_join(
        create_documents_df(spark, rows), n, float(threshold), block_shingles
    )
    assert_same_rows(
        joined_df.collect(), brute_force_jaccard_join(rows, n, Fraction(threshold))
    )


def test_clusters_with_shared_passage_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join_steps, "_COMMON_SHINGLES", 300)
    rng = random.Random(2)
    passage = generate_text(10, 60)
    base_text = f"{passage} {generate_text(11, 200)}"
    templates = [
        base_text,
        apply_random_edits(base_text, rng, 4),
        f"{generate_text(12, 200)} {passage}",
    ]
    texts = [
        apply_random_edits(text, rng, rng.randint(0, 5))
        for text in templates
        for _ in range(50)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + texts[::7]))
    joined_df = jaccard_join(
        create_documents_df(spark, rows), 4, 0.85, block_shingles=8_000
    )
    assert_same_rows(
        joined_df.collect(), brute_force_jaccard_join(rows, 4, Fraction("0.85"))
    )


def test_lightly_edited_copies_are_counted_without_tile_join(spark, monkeypatch):
    tile_results = []
    original_join_tiles = join_steps._join_tiles
    monkeypatch.setattr(
        join_steps,
        "_join_tiles",
        lambda *args: tile_results.append(original_join_tiles(*args))
        or tile_results[-1],
    )
    words = generate_text(13, 200).split()
    rows = [(n, " ".join([*words[:n], f"own{n}", *words[n + 1 :]])) for n in range(200)]
    joined_df = jaccard_join(
        create_documents_df(spark, rows), 4, 0.85, block_shingles=8_000
    )
    assert collect_sorted_rows(joined_df, "doc_id", "component_id", "n_links") == [
        (n, 0, 199) for n in range(200)
    ]
    assert [links_df.count() for links_df in tile_results] == [0]


def test_deduplication_of_large_cells_matches_brute_force(spark):
    rows = [
        row for row in make_edge_case_corpus() if row[0] is not None and row[0] < 700
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), 4, 0.85, block_shingles=2_000
    )
    expected = {
        (component,)
        for _, _, component, _ in brute_force_jaccard_join(rows, 4, Fraction("0.85"))
    }
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(expected)


def test_near_duplicate_groups_match_reference_sql(spark, tiny_dir):
    groups_df = queries.near_duplicate_groups(spark, tiny_dir)
    assert_matches_reference_sql(groups_df, "near_duplicate_groups", tiny_dir)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d"),
        (3, "a b c d e"),
        (4, "a b c x"),
        (None, "a b c d"),
        (6, None),
        (7, ""),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (8, "twice"), (8, "twice"), (9, "TWICE")]
    )
    deduplicated_df = drop_near_duplicates(docs_df, n=1, threshold=0.8)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "size") == [
        (doc_id, "extra") for doc_id in (3, 4, 6, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()


def test_probe_applies_position_and_length_filters():
    sizes = np.array([20, 20, 20, 15, 26])
    positions = np.array([0, 2, 3, 0, 0])
    index = set_skipping.BlockIndex(np.full(5, 7), np.arange(5), sizes, positions)
    assert index.probe(np.array([7]), np.array([0]), 20, Fraction(4, 5)).tolist() == [
        0,
        1,
    ]


def test_similar_sets_reuse_a_single_index_probe(monkeypatch):
    probe_calls = []
    original_probe = set_skipping.BlockIndex.probe
    monkeypatch.setattr(
        set_skipping.BlockIndex,
        "probe",
        lambda *args: probe_calls.append(1) or original_probe(*args),
    )
    common_fields = {"size": 40, "copies": 2, "block": 0, "anchors": [0] * 5}
    rows = [
        {
            "set_id": n,
            "family": n,
            "tokens": [t for t in range(40) if t != 10 + n],
            **common_fields,
        }
        for n in range(20)
    ]
    joined = set_skipping.join_tile(
        pa.Table.from_pylist(rows), 0, (0, 0), Fraction(9, 10)
    )
    assert joined.to_pylist() == [
        {"set_id": n, "links": 38, "root": 0} for n in range(20)
    ]
    assert len(probe_calls) == 1
