import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_text, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write 60 clean documents, plus some (ids from 100) for each stage to remove. "Zzyzx" is a made-up toxic term."""
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = make_text(1000, 30)
    rows = [(seed, make_text(seed, 200)) for seed in range(59)] + [(59, None)]
    rows += [(seed, make_text(seed, 100) + " zzyzx" * 3) for seed in range(100, 120)]
    rows += [
        (200, make_text(1, 200).replace(" ", "\n ")),
        (201, ""),
        rows[2],
        (300, make_text(3, 205)),
    ]
    rows += [(400, f"{make_text(400, 90)} {benchmark_text} {make_text(401, 90)}")]
    docs = documents(spark, rows)
    docs.write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id BETWEEN 100 AND 199) AS toxic").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, folder, tmp_path
):
    docs, ids_per_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = stage(spark, docs, folder)
        assert filtered.dtypes == docs.dtypes
        filtered.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    clean_ids = list(range(60))
    assert ids_per_stage == [
        sorted([*clean_ids, 2, 200, 201, 300, 400]),
        [*clean_ids, 300, 400],
        [*clean_ids, 400],
        clean_ids,
    ]


def test_end_to_end_run_encodes_clean_documents(spark, folder):
    encoded = corpus_pipeline.run(spark, folder).filter("sample = 0")
    assert collect_sorted_rows(encoded, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in range(60)
    ]


def test_long_text_and_null_ids_pass_through_all_stages(spark, folder, tmp_path):
    long_text = make_text(5000, 150_000)
    docs = documents(
        spark,
        [
            (1, long_text),
            (2, f"{long_text} end"),
            *[(None, make_text(5001, 50))] * 2,
            (None, make_text(5002, 50)),
        ],
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert collect_sorted_rows(docs.filter("sample = 0"), "doc_id", "round_trip") == [
        (1, True),
        (None, True),
        (None, True),
    ]


def test_interrupted_run_resumes_from_unfinished_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id >= 300")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise InterruptedError
        return docs.filter("doc_id = 400")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path / "out"))
    assert collect_sorted_rows(
        corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path / "out")),
        "doc_id",
    ) == [(400,)]
    assert calls == ["first", "second", "second"]

    documents(spark, ["other"]).write.parquet(
        str(tmp_path / "other" / "documents.parquet")
    )
    with pytest.raises(ValueError, match="was built from"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "other"), str(tmp_path / "out")
        )


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
