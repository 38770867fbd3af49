"""CSV files keep every text exactly, and headers are matched or refused. All texts are made up."""

import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest

from panelcast.plans import jobs
from panelcast.sources import CollidingColumnsError, MissingColumnsError, read_exports, read_table, write_table


def test_texts_survive_a_round_trip(spark):
    pick = random.Random(4)
    bits = ['"', '""', ",", "\n", "\r\n", "\r", " ", "\t", "\\", "\\\"", "é", "#", "null", "'", ";", "x"]
    rows = [(i, "".join(pick.choices(bits, k=pick.randrange(6))) if i % 9 else None, dt.date(2024, 1, 1), i / 7) for i in range(1500)]
    table = spark.createDataFrame(rows, "i int, text string, dt date, x double")
    path = tempfile.mkdtemp(prefix="panelcast-csv-") + "/t"
    write_table(table, path, order_by=["i"], fmt="csv")
    assert sorted(tuple(r) for r in read_table(spark, path, table.schema, "csv").collect()) == rows


def files(*texts):
    folder = Path(tempfile.mkdtemp(prefix="panelcast-csv-"))
    for i, text in enumerate(texts):
        (folder / f"{i}.csv").write_text(text, encoding="utf-8", newline="")
    return [str(folder / f"{i}.csv") for i in range(len(texts))]


def test_exports_with_line_breaks_and_different_headers(spark):
    first = '﻿dt,atm_id,total_withdrawn_amount_kwd,region\r\n2024-01-01,A,10,"North\nEast, ""old"""\r\n2024-01-02,"A",,\r\n'
    second = " REGION , WITHDRAWN_KWD,ATM_ID,DT\nSouth,7,A,2024-01-01\n,5,A,2024-01-03\n"
    rows = read_exports(spark, files(first, second)).orderBy("row_seq").collect()
    assert [(r.dt, r.atm_id, r.total_withdrawn_amount_kwd, r.region) for r in rows] == [
        ("2024-01-01", "A", "10", 'North\nEast, "old"'),
        ("2024-01-02", "A", None, None),
        ("2024-01-01", "A", "7", "South"),
        ("2024-01-03", "A", "5", None),
    ]
    path = tempfile.mkdtemp(prefix="panelcast-csv-") + "/panel"
    panel = jobs.clean_exports(spark, files(first, second), path).orderBy("dt").collect()
    assert [(r.dt.day, r.withdrawn_kwd, r.region) for r in panel] == [(d, pytest.approx(v, rel=0.01), 'North\nEast, "old"') for d, v in [(1, 17), (2, 0), (3, 5)]]
    with pytest.raises(jobs.EmptyResultError):
        jobs.clean_exports(spark, files("dt,atm_id\nnot-a-date,A\n"), path)
    assert read_table(spark, path, jobs.PANEL_SCHEMA).count() == 3


def test_headers_that_are_refused(spark):
    with pytest.raises(MissingColumnsError, match="atm_id"):
        read_exports(spark, files("dt,region\n2024-01-01,x\n"))
    for header in ("dt,atm_id,DT", "dt,atm_id, dt", "dt,atm_id,region,region"):
        with pytest.raises(CollidingColumnsError, match="dt|region"):
            read_exports(spark, files(f"{header}\n1,2,3,4\n"))
