"""Hand-worked scorecard cases: minute boundaries, case and trailing blanks in statuses, two
pricing rows for one job, the gap between weeks, a non-proofer closing last, last year's cards,
and QA errors after midnight on a quarter's last day."""

from __future__ import annotations

from datetime import date, datetime

from helpers import REVIEWER_SCHEMA, TIMECARD_SCHEMA, config, staged, ts

from proofdesk.functions.dates import period_bounds
from proofdesk.plans import scorecard

AS_OF = datetime(2024, 11, 13, 14, 30)


def _inputs(spark):
    # Staff, pricing rows, jobs, QA rows and timecards made up for the test.
    reviewers = spark.createDataFrame(
        [(1, "A", "One", True), (2, "B", "Two", True), (3, "C", "Three", True), (4, "D", "Four", False)],
        REVIEWER_SCHEMA)
    cfg = config(spark, [(11, 1, 10, 1, "W", False, "20"), (12, 1, 20, 1, "S", True, "10"),
                         (13, 1, 20, 2, "S ", False, "5")])
    jobs = staged(spark, [
        {"job_id": 100, "survey_id": 10, "wave_id": 1, "job_status": "Finalized"},
        {"job_id": 101, "survey_id": 20, "wave_id": 9, "job_status": "hold b"},
        {"job_id": 102, "survey_id": 10, "wave_id": 1, "job_status": "locked  "},
        {"job_id": 103, "survey_id": 10, "wave_id": 1, "job_status": "assigned"},
        {"job_id": 900, "survey_id": 5731, "user_loc_id": 1, "job_date": ts("2024-03-31 09:00:00")},
        {"job_id": 901, "survey_id": 5731, "user_loc_id": 2, "job_date": ts("2023-12-31 00:00:00")},
    ])
    cards = spark.createDataFrame([
        (100, 1, ts("2024-11-12 10:00:59"), ts("2024-11-12 10:30:00")),
        (101, 1, ts("2024-11-05 09:00:00"), ts("2024-11-05 09:12:00")),
        (102, 2, ts("2024-11-10 08:00:00"), ts("2024-11-10 08:10:00")),
        (102, 4, ts("2024-11-11 08:00:00"), ts("2024-11-11 08:05:00")),
        (103, 2, ts("2023-12-15 08:00:00"), ts("2023-12-15 08:40:00")),
    ], TIMECARD_SCHEMA)
    return reviewers, cards, jobs, cfg


def test_scorecard_hand_worked(spark):
    reviewers, cards, jobs, cfg = _inputs(spark)
    rows = {r.mgr_id: r for r in scorecard.reviewer_scorecard(reviewers, cards, jobs, cfg, AS_OF).collect()}
    assert sorted(rows) == [1, 2, 3]
    one, two, three = rows[1], rows[2], rows[3]
    per = lambda r, p: [getattr(r, f"{p}_{x}") for x in ("ytd", "mtd", "wtd", "lw")]
    assert one.errors_ytd == 1 and [one.errors_q1, one.errors_q2, one.errors_q3, one.errors_q4] == [0, 0, 0, 0]
    assert one.days_since_error == 227 and two.days_since_error == 318
    assert per(one, "finished") == [2, 2, 1, 1] and per(two, "finished") == [0, 0, 0, 0]
    assert per(one, "time") == [42, 42, 30, 12] and per(two, "time") == [50, 10, 0, 0]
    assert per(one, "est_time") == [35, 35, 20, 15] and per(two, "est_time") == [0, 0, 0, 0]
    assert per(one, "variance") == [7, 7, 10, -3] and per(two, "variance") == [50, 10, 0, 0]
    assert [round(x, 9) for x in per(one, "percent")] == [1.2, 1.2, 1.5, 0.8]
    assert per(two, "percent") == [0.0, 0.0, 0.0, 0.0]
    assert all(v is None for k, v in three.asDict().items() if k not in
               ("mgr_id", "first_name", "last_name", "error_rank", "rank_ytd", "rank_mtd",
                "rank_wtd", "rank_lw"))
    for r, rank in ((one, 3), (two, 2), (three, 1)):
        assert [r.error_rank, *per(r, "rank")] == [rank] * 5
    assert one.error_cost is None and one.total_rank is None


def test_many_readings_equal_single_reading(spark):
    reviewers, cards, jobs, cfg = _inputs(spark)
    readings = [(date(2024, 11, 9), datetime(2024, 11, 9, 18)), (date(2024, 11, 13), AS_OF),
                (date(2024, 3, 31), datetime(2024, 3, 31, 0, 0))]
    multi = scorecard.reviewer_scorecards(reviewers, cards, jobs, cfg, readings, "week_end").collect()
    for key, as_of in readings:
        single = sorted(tuple(r) for r in scorecard.reviewer_scorecard(reviewers, cards, jobs, cfg, as_of).collect())
        many = sorted(tuple(r)[1:] for r in multi if r.week_end == key)
        assert many == single


def test_period_bounds(spark):
    cases = {
        datetime(2024, 11, 13, 14, 30): ["2024-11-01 00:00", "2024-11-30 00:00", "2024-11-10 14:30",
                                         "2024-11-16 14:30", "2024-11-03 14:30", "2024-11-09 14:30"],
        datetime(2024, 11, 10, 14, 30): ["2024-11-01 00:00", "2024-11-30 00:00", "2024-11-10 14:30",
                                         "2024-11-16 14:30", "2024-11-03 14:30", "2024-11-09 14:30"],
        datetime(2024, 1, 2, 8, 0): ["2024-01-01 00:00", "2024-01-31 00:00", "2023-12-31 08:00",
                                     "2024-01-06 08:00", "2023-12-24 08:00", "2023-12-30 08:00"],
    }
    for as_of, want in cases.items():
        b = period_bounds(as_of)
        row = spark.range(1).select(b["mtd"][0], b["mtd"][1], b["wtd"][0], b["wtd"][1],
                                    b["lw"][0], b["lw"][1]).first()
        assert [v.strftime("%Y-%m-%d %H:%M") for v in row] == want
