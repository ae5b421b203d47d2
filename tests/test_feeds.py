"""Raw CSV drops to gold, and HL7 messages to lab results. All people and values are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalis.plans.feed import refresh_from_lines
from vitalis.sources.hl7 import lab_results, message_faults

AS_OF = "2024-12-31"
EMPLOYEES = "a/employee_master/d1.csv", "a/employee_master/d2.csv"
TESTS, RESULTS = "a/test_master/d1.csv", "a/lab_results/d1.csv"
LINES = {
    EMPLOYEES[0]: [
        "﻿EMP_ID,ssn,email,phone_number,statecode,created_date\r",
        "E1,900-11-2222,old@clinic.example,555-0100,OH,2020-01-01 00:00:00\r",
        "E2,900-33-4444,two@clinic.example,555-0101,TX,2030-01-01 00:00:00\r",  # dated in the future
        "E3,900-55-6666,three@clinic.example,555-0102,TX\r",  # a field short
        "\r",
    ],
    EMPLOYEES[1]: [
        "statecode,emp_id,created_date,ssn,email,phone_number",
        "IA,E1,2020-01-01T00:00:00,900-11-2222,new@clinic.example,555-0100",
        "KY,E1,2020-01-01T00:00:00,900-11-2222,newest@clinic.example,555-0100",
    ],
    TESTS: [
        "test_id,emp_id,order_date,status,amount",
        "T1,E1,2024-03-01 08:00:00,Completed,10",
        "T2,E1,2024-03-01 09:00:00,,10",
        "T3,E1,2024-03-01 09:00:00,Ordered,12d",  # no number
    ],
    RESULTS: [
        "result_id,test_id,emp_id,result_date,result_status",
        "R1,T1,E1,2024-03-03 08:00:00,Abnormal",
    ],
    "a/unknown/d1.csv": ["x", "1"],
}


def test_refresh_from_lines(spark, tmp_path):
    rows = [(key, n, line) for key, lines in LINES.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "object_key string, line_no int, line string").repartition(5)
    lake = str(tmp_path)
    kpis = refresh_from_lines(lines, lake, AS_OF)
    assert [tuple(r) for r in kpis.collect()] == [(dt.date(2024, 3, 1), "KY", 2, 1, 2.0, 1, 0.5, dt.date(2024, 12, 31))]
    staff = spark.read.parquet(f"{lake}/silver/employee_master").collect()
    assert [(r.emp_id, r.masked_email, r.source_file) for r in staff] == [("E1", "***-mple", EMPLOYEES[1])]
    refused = {r.quarantine_reason: r for r in spark.read.parquet(f"{lake}/quarantine/quarantine_emp").collect()}
    assert refused.keys() == {"CORRUPT_RECORD", "TEMPORAL_VIOLATION"}
    corrupt = refused["CORRUPT_RECORD"]
    assert (corrupt.source_file, corrupt.line_no, len(corrupt.line_digest), corrupt._corrupt_record) == (EMPLOYEES[0], 4, 64, None)
    bad_test = spark.read.parquet(f"{lake}/quarantine/quarantine_tests").collect()
    assert [r._corrupt_record for r in bad_test] == [LINES[TESTS][3]]
    secrets = ["900-", "clinic.example", "555-01"]
    for table in (tmp_path / "silver").glob("*"), (tmp_path / "gold").glob("*"), (tmp_path / "quarantine").glob("*"):
        for path in table:
            df = spark.read.parquet(str(path))
            assert df.filter(F.greatest(*[F.contains(F.to_json(F.struct("*")), F.lit(s)).cast("int") for s in secrets]) == 1).isEmpty()
    # A second run replaces silver and gold, and adds to the quarantine.
    assert refresh_from_lines(lines, lake, AS_OF).count() == 1
    assert spark.read.parquet(f"{lake}/quarantine/quarantine_emp").count() == 4


def test_refresh_without_lines(spark, tmp_path):
    lines = spark.createDataFrame([], "object_key string, line_no int, line string")
    assert refresh_from_lines(lines, str(tmp_path), AS_OF).count() == 0


HEADER = "MSH|^~\\&|LIS|Lab|OHS|INTAKE|20240319||ORU^R01^ORU_R01|M1|P|2.5.1"


def message(*segments: str, end: str = "\r") -> str:
    return end.join(segments) + end


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
def test_results_of_a_message(spark, end):
    payload = message(
        HEADER,
        "PID|1||E7^^^OHS^EI~9^^^CLINIC||Doe^Jo",
        "OBR|1|T1^OHS||LIP^Lipid \\T\\ more^L",
        "NTE|1||about the order",
        "OBX|1|NM|1-0^A^LN||7.5|10\\S\\3/uL|1-9|N|||F|||20240319095406-0600|||||||R1^LIS",
        "NTE|1||see A\\F\\B", "NTE|2||\\E\\F\\", "OBX|2|ST|2-0||a^b~c||1-9|HH|||P|||202403190954|||||||R2",
        "OBR|2|T2", "OBX|1|NM|||||||||F|||20240230000000", "NTE|1||", "ZZZ|1", "NTE|1||elsewhere",
        end=end,
    )
    got = lab_results(message_faults(spark.createDataFrame([("k", payload)], "message_key string, payload string")))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("k", 1, "R1", "T1", "E7", "Lipid & more", "1-0", dt.datetime(2024, 3, 19, 9, 54, 6), "Normal", "7.5", "10^3/uL", "see A|B \\F\\"),
        ("k", 2, "R2", "T1", "E7", "Lipid & more", "2-0", dt.datetime(2024, 3, 19, 9, 54), "Pending", "a^b~c", None, None),
        ("k", 3, None, "T2", "E7", None, None, None, "Normal", None, None, None),
    ]


def test_corrupt_messages(spark):
    pid, obr, obx = "PID|1||E7", "OBR|1|T1", "OBX|1|NM|1-0||7"
    cases = {
        "good": (message(HEADER, pid, obr, obx), "result"),
        "no results": (message(HEADER, pid), "result"),
        "no header": (message(pid, obr, obx), "corrupt"),
        "no patient": (message(HEADER, obr, obx), "corrupt"),
        "no order": (message(HEADER, pid, obx), "corrupt"),
        "order too late": (message(HEADER, pid, obx, obr), "corrupt"),
        "another kind": (message(HEADER.replace("ORU^R01", "ADT^A08"), obx), "other"),
        "nothing": ("", "corrupt"),
        "null": (None, "corrupt"),
    }
    df = spark.createDataFrame([(k, p) for k, (p, _) in cases.items()], "message_key string, payload string")
    judged = message_faults(df)
    assert {r.message_key: r.verdict for r in judged.collect()} == {k: v for k, (_, v) in cases.items()}
    assert [r.message_key for r in lab_results(judged).collect()] == ["good"]
