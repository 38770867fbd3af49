"""Personal data: replace numbers, dates and addresses by keyed pseudonyms of the same format.

A value is found by its form and validated (card numbers by their check digit, dates by the
calendar). Its digits are then permuted with a keyed Feistel network: the digits are dealt into
two halves, and in each round a keyed hash of one half is added to the other, each digit within
the range its place allows. That is a permutation of all valid values of a format, so equal
values get equal pseudonyms in every document and different values stay different. Everything
is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DAY_ZERO = "1900-01-01"
DAY_SIDE = 270  # dates less than 270 * 270 days later (to August 2099) are permuted among themselves

# A value must not begin or end inside a longer word or number.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
# Card numbers in their usual layouts, perhaps with a last short group that may or may not belong to them.
CARD_LAYOUT = r"(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![A-Za-z0-9])"
LAST_GROUP = r"(?:[ -]\d{1,3}(?![ .-]?\d)(?=\W?(?:\s|$)))?"
# In any other layout a number ends before a group that begins a value of its own.
OTHER_VALUE = rf"(?:{CARD_LAYOUT}|(?:{IP}|{DATE}|{SOCIAL}|{PHONE})(?![A-Za-z0-9]))"
CARD = rf"(?:{CARD_LAYOUT}{LAST_GROUP}|\d(?:(?:[ -](?!{OTHER_VALUE}))?\d){{12,18}})"
ANY = rf"(?:(?<![A-Za-z0-9])|(?=\+))(?:{EMAIL}|{IP}|{DATE}|{SOCIAL}|{PHONE}|{CARD})(?![A-Za-z0-9])"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _numbers(texts: Column, less: int = 0) -> Column:
    return F.transform(texts, lambda x: x.cast("long") - less)


def permute(numbers: Column, ranges: Column, key: str) -> Column:
    """Permute an array of numbers, the i-th staying below ``ranges[i]``, by a keyed Feistel network."""

    def one_round(state: Column, turn: Column) -> Column:
        # Even places change in even rounds, by a hash of the odd ones, and the other way round.
        fixed = F.transform(F.filter(state, lambda _, i: i % 2 != turn % 2), lambda x: x["v"].cast("string"))
        digest = F.sha2(F.concat_ws(",", F.lit(key), turn, F.size(state), F.array_join(fixed, ",")), 512)

        def moved(x: Column, i: Column, d: Column) -> Column:
            added = F.conv(F.substr(d, i % 16 * 8 + 1, F.lit(8)), 16, 10).cast("long") + i
            return F.when(i % 2 != turn % 2, x).otherwise(F.struct(((x["v"] + added) % x["r"]).alias("v"), x["r"].alias("r")))

        return _let(digest, lambda d: F.transform(state, lambda x, i: moved(x, i, d)))

    start = F.zip_with(numbers, ranges, lambda v, r: F.struct(v.cast("long").alias("v"), r.cast("long").alias("r")))
    return F.transform(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round), lambda x: x["v"])


def _digits(value: Column) -> Column:
    return F.split(F.regexp_replace(value, r"\D", ""), "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order and everything else in place."""

    def before(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", ""))

    return _let(
        digits,
        lambda new: F.array_join(
            F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"\d"), F.get(new, before(i) - 1).cast("string")).otherwise(c)),
            "",
        ),
    )


def _check_sum(digits: Column) -> Column:
    """The sum over a card number's digits that a valid number has divisible by ten."""

    def weighted(digit: Column, i: Column) -> Column:
        doubled = (F.size(digits) - i) % 2 == 0
        return F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(digits, weighted), F.lit(0).cast("long"), lambda a, b: a + b)


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    chars = F.split(name, "")

    def low(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65).otherwise(F.ascii(c))

    ranges = F.transform(chars, lambda c: F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1))
    moved = permute(F.transform(chars, lambda c: F.ascii(c) - low(c)), ranges, key)
    new = F.array_join(F.zip_with(chars, moved, lambda c, v: F.chr(low(c) + v)), "")
    return F.concat(new, F.lit("@"), F.substring_index(value, "@", -1))


def _ip(value: Column, key: str) -> Column:
    parts = _numbers(F.split(value, r"\."))
    new = F.array_join(permute(parts, F.array_repeat(F.lit(256), 4), key).cast("array<string>"), ".")
    return F.when(F.forall(parts, lambda x: x < 256), new)


def _date(value: Column, key: str) -> Column:
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(DAY_ZERO).cast("date"))
    halves = F.array((day / DAY_SIDE).cast("long"), (day % DAY_SIDE).cast("long"))
    new = _let(permute(halves, F.array_repeat(F.lit(DAY_SIDE), 2), key), lambda x: x[0] * DAY_SIDE + x[1])
    moved = F.date_add(F.lit(DAY_ZERO).cast("date"), new.cast("int")).cast("string")
    return F.when(day.between(0, DAY_SIDE**2 - 1), moved)


def _social(value: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    numbers = F.array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)
    new = _let(
        permute(numbers, F.array(F.lit(898), F.lit(99), F.lit(9999)), key),
        lambda x: F.format_string("%03d-%02d-%04d", x[0] + 1 + (x[0] >= 665).cast("long"), x[1] + 1, x[2] + 1),
    )
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), new)


def _phone(value: Column, key: str) -> Column:
    """Ten digits of any value after an optional country code."""
    digits = _numbers(_digits(value))
    new = permute(F.slice(digits, -10, 10), F.array_repeat(F.lit(10), 10), key)
    return _refill(value, F.concat(F.slice(digits, 1, F.size(digits) - 10), new))


def _card(value: Column, key: str) -> Column:
    """A number in a usual layout without the group after it, or else, if that is valid, all of the value."""
    own = F.regexp_extract(value, f"^{CARD_LAYOUT}", 0)
    rest = F.substr(value, F.length(own) + 1)
    return F.coalesce(F.when(rest != value, F.concat(_card_number(own, key), rest)), F.when(rest != "", _card_number(value, key)))


def _card_number(value: Column, key: str) -> Column:
    """The last digit follows from the others, so that the pseudonym is a valid number too."""
    digits = _numbers(_digits(value))
    own = F.slice(digits, 1, F.size(digits) - 1)
    new = _let(
        permute(own, F.transform(own, lambda _: F.lit(10)), key),
        lambda x: F.concat(x, F.array((10 - _check_sum(F.concat(x, F.array(F.lit(0).cast("long")))) % 10) % 10)),
    )
    return F.when(_check_sum(digits) % 10 == 0, _refill(value, new))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``ANY``; null if the value is not valid."""
    forms = [(EMAIL, _email), (IP, _ip), (DATE, _date), (SOCIAL, _social), (PHONE, _phone), (CARD, _card)]
    out = F.lit(None).cast("string")
    for form, replace in reversed(forms):
        out = F.when(value.rlike(f"^(?:{form})$"), replace(value, key)).otherwise(out)
    return out


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number added as ``n_replaced``.

    ``key`` is the secret of the permutation: the same key gives the same pseudonyms. Texts
    without valid values, also null and empty ones, are unchanged with 0. A column of the input
    that is called n_replaced gives way.
    """
    values = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    found = docs.withColumn("_values", F.when(F.col("text").rlike(ANY), values))
    found = found.withColumn("_new", F.transform("_values", lambda value: pseudonym(value, key)))
    new = F.zip_with("_values", "_new", lambda old, new: F.coalesce(new, old))
    text = F.array_join(F.zip_with(F.split("text", ANY, -1), new, lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")
    count = F.coalesce(F.size(F.filter("_new", lambda x: x.isNotNull())), F.lit(0))
    return found.select(
        *[F.when(F.col("_values").isNull(), F.col(c)).otherwise(text).alias(c) if c == "text" else c for c in docs.columns if c != "n_replaced"],
        F.when(F.col("_values").isNull(), 0).otherwise(count).alias("n_replaced"),
    )
