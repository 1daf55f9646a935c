"""End-to-end corpus pipeline tests. The injected low-quality text and toxic words are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from cotista.runtime import materialize
from cotista.sources.raw import raw_path
from tests.llm.corpus import create_documents_df, create_labels_df, generate_text

CLEAN, TOXIC, JUNK, COPIES = (range(start, start + 40) for start in (0, 100, 200, 300))


def write_corpus(spark, raw_dir: str, rows: list[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(raw_path(raw_dir, "documents"))
    labeled_ids = {row[0] for row in rows if row[0] is not None and row[0] % 4}
    labels_df = create_labels_df(
        spark, "quality", [(doc_id, int(doc_id not in JUNK)) for doc_id in labeled_ids]
    )
    is_toxic = labels_df.doc_id.between(TOXIC[0], TOXIC[-1]).cast("int")
    labels_df.withColumn("toxic", is_toxic).write.parquet(raw_path(raw_dir, "labels"))
    return raw_dir


@pytest.fixture
def planted_dir(spark, tmp_path) -> str:
    rows = [(n, generate_text(n, 150)) for n in CLEAN]
    rows += [(n, f"{generate_text(n, 150)} blorp graxx") for n in TOXIC]
    rows += [(n, generate_text(n, 150).replace(" ", "### ")) for n in JUNK]
    rows += [(n, generate_text(n % 5, 150) + " so" * (n % 2)) for n in COPIES]
    rows += [
        rows[7],
        (None, generate_text(0, 150)),
        (401, None),
        (402, ""),
        (403, generate_text(403, 20_000)),
    ]
    rows_with_source = [
        (*row, "aa", ("web", "books", None)[i % 3]) for i, row in enumerate(rows)
    ]
    return write_corpus(spark, str(tmp_path), rows_with_source)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs_df = spark.read.parquet(raw_path(planted_dir, "documents"))
    input_dtypes, counts_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        doc_level_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        counts_by_stage[name] = Counter(
            row.doc_id for row in doc_level_df.select("doc_id").collect()
        )
    deduplicated_ids = [*CLEAN, 401, 402, 403]
    assert counts_by_stage["toxicity"] == Counter(
        [*deduplicated_ids, 7, None, *COPIES, *JUNK]
    )
    assert counts_by_stage["quality"] == Counter([*deduplicated_ids, 7, None, *COPIES])
    assert counts_by_stage["near_duplicates"] == Counter(deduplicated_ids)
    assert (
        counts_by_stage["mixing"].keys() <= set(deduplicated_ids)
        and max(counts_by_stage["mixing"].values()) == 2
    )
    assert counts_by_stage["packing"] == counts_by_stage["mixing"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), [])).isEmpty()
