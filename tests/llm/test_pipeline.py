"""Tests for the corpus pipeline, using sample documents and injected synthetic documents."""

import shutil
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from quayside.llm.frames import store
from tests.building import make_arrow_table, make_df
from tests.comparing import collect_rows
from tests.llm.texts import read_sample_rows, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample = read_sample_rows(
        sample_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )[:300]
    english_text = max((text for _, text, lang, *_ in sample if lang == "en"), key=len)
    unique_texts = [" ".join(english_text.split()[start::7]) for start in range(3)]
    [(question,), *_] = read_sample_rows(sample_dir, "benchmark", "text")
    synthetic_rows = [
        (-1, None),
        (-2, "123 456"),
        (10_001, english_text.upper(), "en"),
        (-3, f"{unique_texts[0]} {question}"),
        (-4, f"{unique_texts[1]} jane@example.com"),
        (-4, f"{unique_texts[1]} jane@example.com"),
        (None, unique_texts[2]),
    ]
    docs_df, dropped_by_stage = (
        with_conflicting_columns(
            make_df(spark, sample + synthetic_rows, SCHEMA), "score", "spans"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, sample_dir))
        assert output_df.dtypes == docs_df.dtypes
        counts_before, counts_after = (
            Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))
            for df in (docs_df, output_df)
        )
        dropped_by_stage.append(counts_before - counts_after)
        docs_df = output_df
    synthetic_ids = {row[0] for row in synthetic_rows}
    assert [dropped.keys() & synthetic_ids for dropped in dropped_by_stage] == [
        {-1, -2},
        {10_001, -4},
        {-3},
        set(),
    ]
    assert (
        len(dropped_by_stage[0]) == 2
        and not dropped_by_stage[3]
        and counts_after.total() > 0.8 * len(sample)
    )
    [(text, n_chars)] = collect_rows(
        docs_df.filter("doc_id = -4").select("text", "n_chars")
    )
    assert text.endswith(" [EMAIL]") and n_chars == len(text)

    sequences_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert {
        doc_id
        for (ids,) in collect_rows(sequences_df.select("doc_ids"))
        for doc_id in ids
    } == set(counts_after)


def test_empty_input(spark, sample_dir, tmp_path):
    pq.write_table(make_arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    shutil.copy(f"{sample_dir}/benchmark.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
