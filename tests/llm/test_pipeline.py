"""Test each pipeline stage on synthetic data with low-quality, duplicate and contaminated rows."""

from collections import Counter

import corpus_pipeline
from clickloom.sources.scratch import materialize
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_TEXT = generate_text("benchmark", 30)


def write_auxiliary_tables(frame, data_dir, labelled_ids):
    labels_df = frame(
        [(doc_id, 1) for doc_id in labelled_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    frame([(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_documents(spark, frame, documents, tmp_path):
    clean = [
        (i, generate_text(i, 200), "en", "big" if i < 100 else "small")
        for i in range(120)
    ]
    low_quality = [(200, "ka $$$ " * 700, "en", "big")]
    duplicates = [
        (201, clean[3][1], "en", "big"),
        (202, replace_random_words(clean[4][1], 0, 2), "en", "big"),
    ]
    contaminated = [
        (
            203,
            f"{generate_text(203, 90)} {BENCHMARK_TEXT} {generate_text(-203, 90)}",
            "en",
            "big",
        )
    ]
    edge_cases = [
        (204, None, None, None),
        (205, "", "en", "big"),
        (None, generate_text("x", 9000), "en", "big"),
    ]
    write_auxiliary_tables(frame, tmp_path, range(0, 120, 2))
    docs_df = input_df = documents(
        clean + low_quality + duplicates + contaminated + edge_cases + clean[:1]
    )

    stage_counts = [Counter(collect_sorted_rows(docs_df, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_counts.append(Counter(collect_sorted_rows(docs_df, "doc_id")))
    raw, filtered, deduplicated, decontaminated, mixed, stored = stage_counts
    assert raw - filtered == {(200,): 1}
    assert filtered - deduplicated == {(0,): 1, (201,): 1, (202,): 1, (205,): 1}
    assert deduplicated - decontaminated == {(203,): 1}
    assert (
        sum(mixed[i,] for i in range(100)) < 100
        and sum(mixed[i,] for i in range(100, 120)) > 20
    )
    assert stored == mixed


def test_handles_empty_input(spark, frame, documents, tmp_path):
    write_auxiliary_tables(frame, tmp_path, [])
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
