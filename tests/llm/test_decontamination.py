"""Tests for the containment search, using a brute-force item-by-document reference."""

import random
import re

import pytest

from quayside.llm import queries
from quayside.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    flag_contaminated,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, plan_of
from tests.llm.texts import make_documents_df, random_text, read_sample_rows

REPORT_COLUMNS = ["doc_id", "contaminated", "n_items", "item_id", "containment"]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_contamination(rows, items):
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = [
            (len(item_shingles & doc_shingles) / len(item_shingles), item_id)
            for item_id, item_shingles in shingled_items
        ]
        matches = sorted((-score, item_id) for score, item_id in scores if score >= 0.8)
        score, item_id = matches[0] if matches else (0.0, None)
        yield doc_id, bool(matches), len(matches), item_id, abs(score)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        brute_force_contamination(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.decontamination(spark, sample_dir), expected)


@pytest.mark.parametrize("block_bytes", [10**7, 30_000])
def test_matches_brute_force_near_threshold_across_item_and_document_sizes(
    spark, block_bytes
):
    rng = random.Random(1)
    items = [(i, random_text(i, rng.choice([5, 9, 14, 30, 204]))) for i in range(30)]
    rows = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        prefix = words[: 4 + round((len(words) - 4) * rng.choice([0.7, 0.8, 1]))]
        filler = random_text(1000 + doc_id, rng.choice([0, 20, 3000]))
        middle = len(prefix) // 2
        split_text = (
            f"{' '.join(prefix[: middle + 4])} {filler} {' '.join(prefix[middle:])}"
        )
        rows.append((doc_id, rng.choice([split_text, f"{filler} {' '.join(prefix)}"])))
    settings = ContainmentSettings(block_bytes=block_bytes)
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), settings
    )
    assert_same_rows(
        flagged_df.select(*REPORT_COLUMNS), brute_force_contamination(rows, items)
    )


@pytest.mark.parametrize("block_bytes", [10**7, 1_000])
def test_handles_edge_case_rows(spark, as_if_large, block_bytes):
    question = random_text(1, 20)
    other_question = random_text(2, 12)
    items = [
        (2, question),
        (2, question),
        (1, question),
        (None, other_question),
        (3, None),
        (4, "?"),
        (5, "Yes"),
    ]
    reformatted = "«" + "!!\n".join(question.upper().split()) + "»"
    rows = [
        (1, None),
        (2, ""),
        (3, "yes we can"),
        (4, "yes."),
        (5, reformatted),
        (5, "clean"),
    ]
    rows += [(None, f"{random_text(3, 50_000)} {other_question}")] * 2
    input_df = make_documents_df(spark, rows, *REPORT_COLUMNS[1:])
    expected = list(brute_force_contamination(rows, items))
    args = (
        input_df,
        make_benchmark_df(spark, items),
        ContainmentSettings(block_bytes=block_bytes),
    )
    assert_same_rows(flag_contaminated(*args).select(*REPORT_COLUMNS), expected)
    clean_df = drop_contaminated(*args)
    assert clean_df.columns == input_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [*rows[:3], (5, "clean")])


@pytest.mark.parametrize("operator", [flag_contaminated, drop_contaminated])
def test_single_block_uses_one_udf_and_no_exchange(spark, operator):
    input_df = make_df(spark, [(1, random_text(1, 30))], "doc_id long, text string")
    plan = plan_of(
        operator(input_df, make_benchmark_df(spark, [(1, random_text(1, 10))]))
    )
    assert (
        "Exchange" not in plan and len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
