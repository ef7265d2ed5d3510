"""End-to-end pipeline tests on synthetic documents with injected data quality issues."""

from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def write_input_folder(spark, folder, docs, labels, benchmark_items):
    tables = {
        "documents": documents(spark, docs),
        "labels": small_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": small_table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        add_conflicting_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_removes_bad_documents_and_encodes_all_clean_documents(spark, tmp_path):
    benchmark_text = generate_text(-1, 25)
    passage = generate_text(-2, 60)
    clean = [(n, generate_text(n, 100)) for n in range(10, 300)]
    clean += [(n, f"{passage} {generate_text(n, 60)}") for n in range(300, 320)]
    clean += [(320, None), (321, generate_text(321, 100_000)), (None, "no id")]
    toxic = [
        (n, f"{generate_text(n, 50)} snorfle {generate_text(n + 500, 50)} blatwit")
        for n in range(400, 460)
    ]
    duplicates = [
        clean[0],
        (500, clean[1][1]),
        (501, replace_random_words(clean[2][1], 0, 1)),
        (502, ""),
    ]
    contaminated = [
        (600, f"{generate_text(600, 5_000)} {benchmark_text} {generate_text(601, 50)}")
    ]
    labels = [(n, 0) for n in range(10, 250)] + [(n, 1) for n in range(400, 440)]
    benchmark_items = [(1, benchmark_text), (2, "w1")]
    folder = write_input_folder(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated,
        labels,
        benchmark_items,
    )
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256"),
        [(id_, sha256((text or "").encode()).hexdigest()) for id_, text in clean],
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        to_tuples(
            corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [], [], []))
        )
        == []
    )


def test_toxicity_stage_trains_on_all_labels(spark, tmp_path):
    ids = [n for n in range(60) if crc32(str(n).encode()) % 5 == 0]
    folder = write_input_folder(spark, tmp_path, [], [(n, 1) for n in ids], [])
    docs = documents(spark, [(n, generate_text(n, 20)) for n in ids])
    assert ids and corpus_pipeline.remove_toxic(spark, docs, folder).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    folder = write_input_folder(
        spark, tmp_path, [(n, "text") for n in range(4)], [], []
    )
    calls = []

    def run_pipeline(*conditions):
        def make_filter_stage(condition):
            return lambda spark, docs, _: calls.append(condition) or docs.filter(
                condition
            )

        stages = [
            (f"stage{n}", make_filter_stage(condition))
            for n, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, folder, str(tmp_path / "out")).select(
            "doc_id"
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id > 0", "if(doc_id = 2, raise_error('stopped'), true)")
    assert_same_rows(run_pipeline("doc_id > 0", "doc_id < 3"), [(1,), (2,)])
    assert calls.count("doc_id > 0") == 1
