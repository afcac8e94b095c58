"""End-to-end tests for the corpus jobs and pipeline on complete data directories."""

import random
import runpy
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from crashlens.llm import jobs, jobs_sql
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    replace_words,
    write_tables,
)

JOBS = [
    jobs.source_mix,
    jobs.near_duplicates,
    jobs.language_id,
    jobs.main_text,
    jobs.quality_rules,
    jobs.license_scan,
    jobs.toxicity_scores,
    jobs.benchmark_leaks,
    jobs.quality_scores,
    jobs.likelihood_scores,
]

REFERENCE_SQL = {
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATES,
    jobs.benchmark_leaks: jobs_sql.BENCHMARK_LEAKS,
}

# Job -> ((fold count, held-out fold), label table, label column, prediction column, min recall).
CLASSIFIERS = {
    jobs.language_id: ((4, 2), "documents", "lang", "lang_pred", 0.99),
    jobs.toxicity_scores: ((5, 0), "labels", "toxic", "predicted", 0.9),
    jobs.quality_scores: ((3, 1), "labels", "quality", "predicted", 0.97),
}


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_documents"))


@pytest.fixture(scope="module", autouse=True)
def head_start(start, no_rows, samples_dir, medium_dir):
    for job in REFERENCE_SQL:
        start(job, medium_dir)
    for job in [*JOBS, corpus_pipeline.run]:
        start(job, no_rows)
    for job in CLASSIFIERS:
        start(job, f"{samples_dir}/sf0.1")


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_give_empty_results(start, no_rows, job):
    result_df = start(job, no_rows).result()
    assert collect_rows(result_df) == []
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(start, medium_dir, job):
    assert_matches_sql(start(job, medium_dir).result(), medium_dir, REFERENCE_SQL[job])


def test_cli_runs_corpus_job(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["llm", "license_scan", small_dir, "--rows", "1"])
    runpy.run_module("crashlens.llm", run_name="__main__")
    assert "base_labels" in capsys.readouterr().out


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_per_class_recall_meets_minimum_on_held_out_documents(start, samples_dir, job):
    (n_folds, fold), table_name, label_col, pred_col, min_recall = CLASSIFIERS[job]
    scored_df = start(job, f"{samples_dir}/sf0.1").result().toPandas()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in scored_df["doc_id"]
    ]
    assert (
        list(scored_df["held_out"]) == held_out
        and scored_df["score"].between(0, 1).all()
    )
    eval_df = scored_df[held_out].merge(
        pd.read_parquet(f"{samples_dir}/sf0.1/{table_name}.parquet")
    )
    assert (eval_df[label_col] == eval_df[pred_col]).groupby(
        eval_df[label_col]
    ).mean().min() >= min_recall


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # The insult, low-quality text and benchmark item are synthetic test data.
    item = generate_text(20, "item")
    texts = [generate_text(60, n) for n in range(80)]
    sample = random.Random(0).sample
    texts += [
        replace_words(generate_text(60, n), sample(range(60), 3), "zorkface")
        for n in range(80, 110)
    ]
    texts += [generate_text(60, n).replace(" ", "### ") for n in range(110, 140)]
    texts += [
        texts[0],
        replace_words(texts[1], [59]),
        f"{generate_text(60, 'leak')} {item}",
    ]
    rows = [(n, text, "aa", f"source {n % 3}") for n, text in enumerate(texts)]
    labels = [(n, int(n < 110), int(80 <= n < 110)) for n in range(140)]
    data_dir = write_tables(
        tmp_path,
        documents=rows + make_edge_case_documents(),
        labels=labels,
        benchmark=[(1, item)],
    )
    mix_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    extra_ids_by_stage = [range(110, 143), range(140, 143), [142], []]
    for (stage_name, _), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage_name))
        assert_same_rows(
            stage_df.where("doc_id < 900"), [rows[n] for n in (*range(80), *extra_ids)]
        )
    assert mix_df.columns == [*stage_df.columns, "repetition"]
    assert (
        set(rows[:80])
        <= set(collect_rows(mix_df.drop("repetition")))
        <= set(collect_rows(stage_df))
    )
