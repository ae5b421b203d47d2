"""Reports on employees, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from vitalis.plans import workforce


def test_coverage_needs_a_completed_test_within_the_year(spark, odd):
    staff = spark.createDataFrame(
        [("a", " tx", "welder", "s", None), ("b", "TX", "welder", "s", "Y"), ("c", None, None, "s", "Active"), ("d", "TX", "welder", "s", " INACTIVE")],
        "emp_id string, statecode string, primary_job string, supervisor string, active string",
    )
    day = dt.datetime
    tests = spark.createDataFrame(
        [("a", " completed", day(2024, 12, 31, 23)), ("a", "Completed", day(2024, 1, 1)), ("b", "Completed", day(2023, 12, 31, 23)), ("c", "Ordered", day(2024, 5, 1)), (None, "Completed", None)],
        "emp_id string, status string, order_date timestamp_ntz",
    )
    got = {r.emp_id: (r.statecode, r.covered) for r in workforce.with_coverage(staff, tests).collect()}
    assert got == {"a": ("TX", True), "b": ("TX", False), "c": (None, False)}
    rows = workforce.employee_test_coverage(spark, odd).collect()
    assert rows and all(0 <= r.n_uncovered <= r.n_employees for r in rows)


def test_exposure_counts_people_not_results(spark):
    staff = spark.createDataFrame([("a", "welder"), ("b", "welder"), ("c", "clerk"), ("d", "clerk"), ("e", None)], "emp_id string, primary_job string")
    results = spark.createDataFrame(
        [("a", "L1", "Abnormal"), ("a", "L1", "critical "), ("b", "L1", "Normal"), ("c", "L1", "abnormal"), ("d", "L1", "Normal"),
         ("d", "L1", "Abnormal"), ("e", "L1", "Abnormal"), ("a", "L2", "Normal"), ("a", None, "Normal"), ("b", "L2", "Pending")],
        "emp_id string, loinc_code string, result_status string",
    )
    got = {tuple(r) for r in workforce.exposure_by_job(results, staff).select("primary_job", "loinc_code", "n_tested", "n_abnormal", "others_tested", "others_abnormal", "relative_risk").collect()}
    assert got == {("welder", "L1", 2, 1, 2, 2, 0.5), ("clerk", "L1", 2, 2, 2, 1, 2.0), ("welder", "L2", 1, 0, 0, 0, None)}


def test_orders_keep_the_version_of_their_time(spark):
    day = dt.datetime
    history = spark.createDataFrame(
        [("a", "Y", "Austin", "TX", "s1", day(2024, 1, 1), day(2024, 6, 1)), ("a", "Y", "Reno", "NV", "s2", day(2024, 6, 1), None)],
        "emp_id string, active string, city string, statecode string, supervisor string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    orders = spark.createDataFrame(
        [("1", "a", day(2023, 1, 1)), ("2", "a", day(2024, 5, 31)), ("3", "a", day(2024, 6, 1)), ("4", "a", None), ("5", None, day(2024, 7, 1)), ("6", "z", day(2024, 7, 1))],
        "test_id string, emp_id string, order_date timestamp_ntz",
    )
    got = {r.test_id: r.city for r in workforce.orders_with_history(orders, history).collect()}
    assert got == {"1": None, "2": "Austin", "3": "Reno", "4": None, "5": None, "6": None}
