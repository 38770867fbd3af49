"""The feed's parsing rules, checked on random text against a direct statement of them as patterns."""

from __future__ import annotations

import datetime as dt
import random
import re

from panelcast.functions import parse_day, parse_number
from panelcast.operators import clean, quality
from panelcast.sources import read_feed, table_path

NUMBER = re.compile(r"\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*")
DAY = re.compile(r"\s*(\d{4})-(\d{2})-(\d{2})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*")


def expected_number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    v = float(m.group(1))
    return v if abs(v) < float("inf") else None


def expected_day(text):
    if text is None:
        return None
    m = DAY.fullmatch(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _random_texts(alphabet, pieces, n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        parts = [rng.choice(pieces) if rng.random() < 0.5 else rng.choice(alphabet) for _ in range(rng.randint(0, 6))]
        out.append("".join(parts))
    return out


def test_numbers_match_the_rule(spark):
    # Made-up export text: digits, signs, separators, words and white space mixed at random.
    pieces = ["12", "3.5", "1e3", "-", "+", ".", "e", "E", " ", "\t", ",", "NaN", "inf", "d", "0", "999", "1e999", "x"]
    texts = _random_texts("0123456789+-.eE ,\tdxn", pieces, 3000, seed=7) + [None, "", "  ", "1.", ".5", "+.5e-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    for text, value in zip(texts, got):
        assert value == expected_number(text), repr(text)


def test_days_match_the_rule(spark):
    # Made-up date text: valid and invalid days, times and separators mixed at random.
    pieces = ["2024", "-", "01", "02", "13", "29", "30", "31", " ", "23:59:59", "24:00:00", "12:60:00", ":", "/", "\t"]
    texts = _random_texts("0123456789-: /", pieces, 3000, seed=11) + [
        None, "2024-02-29", "2023-02-29", " 2024-01-05 13:45:00 ", "2024-01-05  13:45:00", "2024-1-05",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    for text, value in zip(texts, got):
        assert value == expected_day(text), repr(text)


def test_the_code_generated_for_a_feed_is_short_enough_for_java_to_compile(spark, small_tables, capsys):
    # Methods of more than 8,000 bytes are left to the interpreter.
    raw = read_feed(spark, table_path(small_tables, "atm_feed"))
    for table in (clean.kept_reports(clean.type_feed(raw)), quality.quarantined(quality.classify_reports(raw))):
        table.explain(mode="codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000


def test_days_and_numbers_that_only_look_plain(spark):
    # Made-up text that Spark's casts would take, or that is as long as a day.
    days = ["0001-01-01", "12021-1-01", "+2021-1-01", "2021-01-1T", "2021-1-1 5", "2021-01-0١", "9999-12-31"]
    numbers = ["0x1p3", "-0X1P3", "12f", "1D", "\x011", "1١", "1e999", "-1e999", "\n7 ", "+.5", "1e", "-"]
    got = spark.createDataFrame([(t,) for t in days], "t string").select(parse_day("t")).collect()
    assert [r[0] for r in got] == [expected_day(t) if t.isascii() else None for t in days]
    got = spark.createDataFrame([(t,) for t in numbers], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in got] == [expected_number(t) if t.isascii() else None for t in numbers]
