"""Model tests using held-out sample data and synthetic histories with known anomalies."""

import random
from statistics import mean

import pytest

from quayside.models import durations, failure_risk, rhythms
from quayside.plans import learning
from quayside.plans.files import CHECKED_FILES_CTES
from tests.building import at, make_df
from tests.comparing import collect_rows, run_sql

HOUR, DAY = 3600, 86_400

LABELS_SQL = f"""
WITH {CHECKED_FILES_CTES}
SELECT arrival_seq, regexp_extract(object_name, '^([^/]*)/', 1), NOT accepted,
       arrived_at < TIMESTAMPTZ '{learning.DEFAULT_TRAINING_END}'
FROM verdicts JOIN arrivals USING (arrival_seq)"""


def area_under_curve(predictions):
    positive_scores = [score for score, failed in predictions if failed]
    negative_scores = [score for score, failed in predictions if not failed]
    return mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def test_failure_risk_holdout_auc_is_comparable_to_folder_baseline(spark, sample_dir):
    labels = collect_rows(run_sql(sample_dir, LABELS_SQL))
    training = [
        (folder, failed) for _, folder, failed, is_training in labels if is_training
    ]
    holdout = [
        (seq, folder, failed)
        for seq, folder, failed, is_training in labels
        if not is_training
    ]

    def get_failure_rate(folder):
        return mean(
            [failed for f, failed in training if f == folder]
            or [failed for _, failed in training]
        )

    risks = dict(collect_rows(learning.upload_failure_risk(spark, sample_dir)))
    assert set(risks) == {seq for seq, *_ in holdout}
    assert all(0 < risk < 1 for risk in risks.values())
    baseline_auc = area_under_curve(
        [(get_failure_rate(folder), failed) for _, folder, failed in holdout]
    )
    assert (
        area_under_curve([(risks[seq], failed) for seq, _, failed in holdout])
        >= baseline_auc - 0.05
    )


def test_failure_risk_defaults_to_half_without_training_data(spark):
    arrivals_df = make_df(spark, [(1, 1, "bucket", "web/a.csv")], "arrivals")
    scorecard = failure_risk.train(
        arrivals_df.selectExpr("*", "true AS failed").filter("false")
    )
    assert collect_rows(
        failure_risk.with_risk(arrivals_df, scorecard).select("risk")
    ) == [(0.5,)]


def test_evaluation_counts_ties_as_half_in_auc(spark):
    predictions = [(0.1, False), (0.1, True), (0.5, False), (0.5, False), (0.9, True)]
    [metrics] = collect_rows(
        failure_risk.evaluate(
            make_df(spark, predictions, "risk double, failed boolean")
        )
    )
    brier_score = mean((risk - failed) ** 2 for risk, failed in predictions)
    assert metrics == pytest.approx((2, 3, area_under_curve(predictions), brier_score))


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0, 2), (100, 3), (300, 5), (None, 99)], (3, 2, 0.01, 0, 11_800)),
        ([(0, 5), (10, 4)], (2, 5, -0.1, 0, None)),
        ([(7, 1), (7, 9)], (2, None, None, None, None)),
    ],
)
def test_linear_regression_of_duration_on_row_count(spark, points, expected):
    runs = [(row_count, at(0), at(seconds)) for row_count, seconds in points]
    schema = "rows_staged bigint, started_at timestamp, ended_at timestamp"
    assert collect_rows(durations.fit_duration_model(make_df(spark, runs, schema))) == [
        pytest.approx(expected)
    ]


def test_detects_injected_anomalies_without_flagging_low_volume_weekends(spark):
    rng, uploads = random.Random(4), []
    anomalies = {
        10: ("missing", 0, 1),
        17: ("few_files", 6, 1),
        24: ("many_files", 120, 1),
        31: ("small_files", 40, 0.05),
        38: ("large_files", 40, 20),
    }
    for day in range(57):
        baseline_count = 4 if at(day * DAY).weekday() >= 5 else 40
        for sender in ("web/s0", "web/s1"):
            _, count, scale = (anomalies if sender == "web/s0" else {}).get(
                day, ("", baseline_count, 1)
            )
            upload_times = [day * DAY + rng.uniform(8, 18) * HOUR for _ in range(count)]
            uploads += [
                (
                    f"gs://b/{sender}/x/a.csv",
                    at(upload_time),
                    int(scale * rng.lognormvariate(8, 0.5)),
                )
                for upload_time in upload_times
                if upload_time < 56 * DAY + 9 * HOUR
            ]
    uploads.append(("gs://b/new.csv", at(56 * DAY), None))
    schema = "source_file string, published_at timestamp, size_bytes bigint"
    activity_df = rhythms.hourly_activity(make_df(spark, uploads, schema))

    daily_df = rhythms.detect_daily_anomalies(
        activity_df, rhythms.fit_baselines(activity_df)
    )
    flagged = collect_rows(
        daily_df.filter("verdict <> 'normal'").select(
            "sender", "upload_date", "verdict"
        )
    )
    expected = [
        ("web/s0", at(day * DAY).date(), anomaly[0])
        for day, anomaly in anomalies.items()
    ]
    assert sorted(flagged) == [("", at(56 * DAY).date(), "learning"), *expected]


def test_long_outage_does_not_lower_baseline(spark):
    days = [day for day in range(70) if not 30 <= day < 50]
    uploads = [
        ("gs://b/web/s0/a.csv", at(day * DAY + n * HOUR), 900)
        for day in days
        for n in range(10)
    ]
    schema = "source_file string, published_at timestamp, size_bytes bigint"
    baselines_df = rhythms.fit_baselines(
        rhythms.hourly_activity(make_df(spark, uploads, schema))
    )
    assert {
        round(baseline, 6)
        for (baseline,) in collect_rows(baselines_df.select("usual_uploads"))
    } == {10}
