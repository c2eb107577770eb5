"""End-to-end tests for the five-stage pipeline, with one synthetic case per stage."""

import pytest

import corpus_pipeline
from tabmill.sources.tables import create_small_df
from tests.llm.support import edited, generate_text, with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}
FOOTER = generate_text("footer", 6)
ITEM = generate_text("item", 30)


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            create_small_df(spark, tables.get(name, []), schema)
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = [(i, generate_text(i, 100 + i)) for i in range(40)]
    texts += [(i, "BUY!!! " * i) for i in range(40, 60)]
    texts += [(i, f"{generate_text(i, 100)}\n{FOOTER}") for i in (60, 61, 62)]
    texts += [
        (63, texts[1][1]),
        (64, edited(texts[30][1], [50])),
        texts[2],
        (None, generate_text(99, 99)),
    ]
    texts += [(65, f"{generate_text(65, 80)} {ITEM}"), (66, None), (67, "")]
    input_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("tables"),
        documents=[
            (i, text, None, ("a", "b", None)[(i or 0) % 3], None) for i, text in texts
        ],
        labels=[(i, int(i < 40 or i > 59)) for i in range(63)] + [(66, 0), (67, 0)],
        benchmark=[(1, ITEM), (2, None)],
    )
    output_dir = tmp_path_factory.mktemp("stages")
    corpus_pipeline.main([input_dir, "--output", str(output_dir)])
    tables = {"input": spark.read.parquet(f"{input_dir}/documents.parquet")}
    stage_names = (name for name, _ in corpus_pipeline.STAGES)
    return tables | {
        name: spark.read.parquet(f"{output_dir}/{name}") for name in stage_names
    }


def lost(stages, from_stage, to_stage):
    dropped_ids = (
        stages[from_stage].select("doc_id").exceptAll(stages[to_stage].select("doc_id"))
    )
    return sorted(row.doc_id for row in dropped_ids.collect())


def test_each_stage_drops_only_expected_documents(stages):
    assert lost(stages, "input", "quality") == [*range(40, 60), 66, 67]
    assert lost(stages, "quality", "line_dedup") == []
    assert lost(stages, "line_dedup", "near_dedup") == [2, 63, 64]
    assert lost(stages, "near_dedup", "decontamination") == [65]


def test_downstream_stages_receive_line_deduplicated_text(stages):
    rows = stages["decontamination"].collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [62]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_mixing_upsamples_filtered_corpus_by_50_percent(stages):
    filtered_rows, mixed_rows = (
        stages[name].collect() for name in ("decontamination", "mixing")
    )
    assert {row.doc_id for row in mixed_rows} <= {row.doc_id for row in filtered_rows}
    n_filtered_words, n_mixed_words = (
        sum(len(row.text.split()) for row in rows)
        for rows in (filtered_rows, mixed_rows)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_filtered_words, abs=3 * 128)


def test_stages_before_mixing_preserve_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
