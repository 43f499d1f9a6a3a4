from collections import Counter
from itertools import pairwise

import pyarrow as pa

import corpus_pipeline
from tablelearn.llm import toxicity
from tablelearn.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from tablelearn.sources.tables import input_path, create_small_df
from tests.comparing import collect_records
from tests.llm.samples import (
    make_clean_rows,
    create_documents_df,
    generate_toxic_text,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_contiguous_packing
from tests.test_large_rows import spy_on_calls


def write_tables(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(input_path(folder, "documents"))
    create_small_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        input_path(folder, "labels")
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = make_clean_rows() + [
        (300 + i, generate_text(300 + i), "aa") for i in range(150)
    ]
    toxic = [(1000 + i, generate_toxic_text(1000 + i), "aa") for i in range(25)]
    duplicates = [
        (2000, clean[0][1], "aa"),
        (2001, clean[1][1].replace("\n", "  "), "bb"),
    ]
    low_quality = [(3000, generate_text(5).upper(), "aa"), (3001, None, None)]
    labels = [(row[0], 1, int(row in toxic)) for row in clean[:100] + toxic[:20]]
    data_dir = write_tables(
        spark, tmp_path, clean + toxic + duplicates + low_quality, labels
    )

    pieces = collect_records(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    )
    stage_paths = (
        tmp_path / "stages" / name / "v000001" for name, _ in corpus_pipeline.STAGES
    )
    stage_ids = [
        {row.doc_id for row in spark.read.parquet(str(path)).collect()}
        for path in stage_paths
    ]
    for actual_ids, expected_rows in zip(
        stage_ids, [clean + toxic + duplicates, clean + duplicates, clean]
    ):
        assert actual_ids == {row[0] for row in expected_rows}
    assert (
        all(later <= earlier for earlier, later in pairwise(stage_ids))
        and stage_ids[4] == stage_ids[3]
    )
    lang_counts = Counter(lang for doc_id, _, lang in clean if doc_id in stage_ids[3])
    assert (
        80 < lang_counts["aa"] < 130 and min(lang_counts["bb"], lang_counts["cc"]) >= 27
    )
    assert_contiguous_packing(pieces, 2048)


def test_every_stage_handles_edge_cases_and_clashing_columns(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, make_edge_case_rows(), [(None, None, None), (1, None, 1)]
    )
    docs = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    *filtered_dfs, pieces_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(result.columns == list(DOCUMENT_COLUMNS) for result in filtered_dfs)
    quality_ids, non_toxic_ids, deduplicated_ids, mixed_ids = (
        Counter(row[0] for row in df.collect()) for df in filtered_dfs
    )
    all_ids = Counter(row[0] for row in make_edge_case_rows())
    assert quality_ids == Counter([6, 7, 8, 2**62, 2**62, None])
    assert non_toxic_ids == mixed_ids == all_ids
    assert deduplicated_ids == all_ids - Counter([-2, -1, 7, 2**62])
    assert (
        Counter(row.doc_id for row in pieces_df.collect() if row.piece == 0) == all_ids
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


def test_packing_limits_arrow_batch_size_in_untuned_session(spark, monkeypatch):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def pack_and_measure(*args):
        return original_pack(*args).mapInArrow(get_batch_sizes, "size long")

    original_pack = corpus_pipeline.pack_pieces
    untuned_session = spark.newSession()
    untuned_session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(corpus_pipeline, "pack_pieces", pack_and_measure)
    docs = untuned_session.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' a', 2047) AS text"
    )
    sizes = [
        size
        for [size] in corpus_pipeline.pack_sequences(
            untuned_session, docs, ""
        ).collect()
    ]
    assert sum(sizes) > 1000 * 2048 * 4 and max(sizes) < 3 << 20


def test_toxicity_counts_terms_without_chaining_python_udfs(
    spark, tmp_path, monkeypatch
):
    def has_python_udf(examples, *_) -> bool:
        return "EvalPython" in examples._jdf.queryExecution().optimizedPlan().toString()

    rows = make_clean_rows(7) + [
        (1000 + i, generate_toxic_text(1000 + i), "aa") for i in range(5)
    ]
    data_dir = write_tables(
        spark, tmp_path, rows, [(i, 1, int(i >= 1000)) for i, *_ in rows]
    )
    has_udf_per_call = spy_on_calls(
        monkeypatch, toxicity, "_term_totals", has_python_udf
    )
    corpus_pipeline.drop_toxic(spark, create_documents_df(spark, rows), data_dir)
    assert has_udf_per_call == [False, False]
