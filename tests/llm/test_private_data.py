"""Pseudonyms keep their format, stay linked and never collide."""

import re
from datetime import date

from pyspark.sql import functions as F

from panelcast.llm import private_data

# All values are made up.
VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "4981021525375367": r"\d{16}",
    "192.168.10.7": r"\d+\.\d+\.\d+\.\d+",
    "1987-02-28": r"\d{4}-\d\d-\d\d",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "+1 (437) 555-0689": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "Ann.lee77@mail1.example.com": r"[A-Z][a-z]{2}\.[a-z]{3}\d\d@mail1\.example\.com",
}
INVALID = ["4111111111111112", "300.1.1.1", "1987-02-30", "000-12-3456", "x1987-02-28", "12345", "no one"]


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def test_values_are_replaced_in_place(spark):
    texts = [f"start {value}, then {value}." for value in VALUES] + [f"a {x} b" for x in INVALID] + [None, "", "$1 \\ plain"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    rows = private_data.pseudonymize(docs, "key").orderBy("doc_id").collect()
    for row, (value, form) in zip(rows, VALUES.items(), strict=False):
        first, second = re.fullmatch(f"start ({form}), then ({form})\\.", row.text).groups()
        assert first == second != value and row.n_replaced == 2
    assert luhn(rows[0].text.split(",")[0]) % 10 == luhn(rows[1].text.split(",")[0]) % 10 == 0
    date.fromisoformat(rows[3].text[6:16])
    assert [(r.text, r.n_replaced) for r in rows[len(VALUES) :]] == [(t, 0) for t in texts[len(VALUES) :]]
    again = private_data.pseudonymize(docs, "other key").orderBy("doc_id").first()
    assert again.text != rows[0].text


def test_phone_numbers_with_any_digits(spark):
    # Made-up numbers.
    texts = ["+1 (152) 555-8590", "(052) 155-8590", "152-055-8590", "152.555.8590", "+11525558590"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = private_data.pseudonymize(docs, "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1] * len(texts)
    assert [re.sub(r"\d", "0", r.text[2:]) for r in rows] == [re.sub(r"\d", "0", t[2:]) for t in texts]
    assert re.sub(r"\D", "", rows[0].text) == re.sub(r"\D", "", rows[4].text) != "11525558590"


def test_card_numbers_beside_other_numbers(spark):
    # Made-up numbers; the stars stand for the card number.
    card, other = "4111 1111 1111 1111", "3782 822463 10005"
    texts = ["* 12/27", "* 123", "2 *", "12 34 * 123.", "* 12-27", "* 5 6", "7 8 9 *, 10"]
    texts = [t.replace("*", c) for c in (card, card.replace(" ", ""), card.replace(" ", "-"), other) for t in texts]
    more = [f"{card} {card}", f"{card} 123-45-6789", "2 123-45-6789 555", "6011 0000 0000 0000 118", "41111 11111 11111 1"]
    docs = spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")
    rows = private_data.pseudonymize(docs, "key").orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=False):
        own = max(re.findall(r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|\d{4} \d{6} \d{5}", text), key=len)
        before, after = text.split(own)
        new = row.text[len(before) : len(before) + len(own)]
        assert row.n_replaced == 1 and row.text == before + new + after and new != own and luhn(new) % 10 == 0
    assert luhn(more[3]) % 10 == 0 != luhn(more[3][:19]) % 10
    assert [r.n_replaced for r in rows[len(texts) :]] == [2, 2, 1, 1, 1]


def test_permutation_is_one_to_one(spark):
    grid = spark.range(7 * 5 * 4).select(F.array(F.expr("id % 7"), F.expr("id div 7 % 5"), F.expr("id div 35")).alias("x"))
    moved = grid.select("x", private_data.permute(F.col("x"), F.array(F.lit(7), F.lit(5), F.lit(4)), "key").alias("y")).collect()
    assert {tuple(r.y) for r in moved} == {tuple(r.x) for r in moved}
    assert sum(r.x != r.y for r in moved) > 100


def test_empty_table(spark):
    assert private_data.pseudonymize(spark.createDataFrame([], "doc_id long, text string"), "key").count() == 0
