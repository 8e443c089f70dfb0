import pytest

import corpus_pipeline
from ledgercast.sources.folders import materialize
from tests.llm.support import documents, generate_text
from tests.support import create_df

BENCHMARK_TEXT = generate_text(-1, 30)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_TEXT), (None, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, tables):
    long_text = generate_text(50, 30_000)
    languages = enumerate(["north", "south"] * 20)
    clean_rows = [
        (n, generate_text(n, 60, language), language, "large" if n > 5 else None)
        for n, language in languages
    ]
    clean_rows += [
        (50, long_text, None, "large"),
        (None, generate_text(51, 60), None, None),
    ]
    removed_by_stage = {
        "language_id": [
            (60, None, "north"),
            (61, "", "north"),
            (62, "1 2 3 !", "south"),
        ],
        "exact_dedup": [
            (63, clean_rows[0][1].replace(" ", "\n"), "north"),
            clean_rows[1],
        ],
        "near_dedup": [(64, long_text + " thing", "north")],
        "decontamination": [
            (65, f"{generate_text(65, 99)} {BENCHMARK_TEXT.upper()}", "north")
        ],
    }
    rows = clean_rows + sum(removed_by_stage.values(), [])
    docs = documents(spark, rows)
    expected_ids = [row[0] for row in rows]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, tables), name)
        for row in removed_by_stage[name]:
            expected_ids.remove(row[0])
        assert filtered_df.dtypes == docs.dtypes
        assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
            expected_ids, key=str
        ), name
        docs = filtered_df

    mixture = mix_stage(spark, docs, tables).collect()
    assert sorted(row.position for row in mixture) == list(range(48))
    assert {row[:2] for row in mixture} <= {row[:2] for row in clean_rows}
    assert sum(row.source is None for row in mixture) == 16


def test_run_returns_mixture_of_clean_documents(spark, tables):
    clean_rows = [(n, generate_text(n, 60), "north", "web") for n in range(16)]
    dirty_rows = [
        (20, "1 2 3", "north", "web"),
        (21, *clean_rows[0][1:]),
        (22, f"{generate_text(22, 9)} {BENCHMARK_TEXT}", "north", "web"),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{tables}/documents.parquet"
    )
    assert (
        sorted(row[:4] for row in corpus_pipeline.run(spark, tables).collect())
        == clean_rows
    )


def test_empty_input_returns_no_rows(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).isEmpty()
