"""Replace personal data in texts by pseudonyms of the same format.

A value is taken apart into symbols, each with a number of choices: digits and letters of a number or a
name, the octets of an address, the day within 400 years of a date. A keyed Feistel network permutes
the values of one format among themselves. So equal values stay equal over all documents, different
ones stay different, and whoever has the key can undo it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8
DAYS = (189, 773)  # their product is the number of days in 400 years, after which the calendar repeats

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|\.[0-9])"
DATE = r"(?<![0-9A-Za-z/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9A-Za-z]|[/.-][0-9])"
#: North American numbers, then others from a plus sign on, with or without an area code in brackets.
PHONE = (r"(?<![0-9A-Za-z+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"|\+[1-9](?:[ .-]?[0-9]){7,14}|\+[1-9][0-9]{0,2}[ .-]?\([0-9]{1,4}\)(?:[ .-]?[0-9]){6,10})(?![0-9A-Za-z])")
#: A country code ends at a separator, or else where the numbering plan ends it.
COUNTRY = r"\+(?:[0-9]{1,3}(?=[ .(-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .-]?"
CARD = r"(?<![0-9A-Za-z.+-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z]|[.-][0-9])"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
#: The usual groups of a card number, sought from every group of digits on: dates or codes may stand beside it.
GROUPED_CARD = (r"(?<![0-9A-Za-z.+-])(?=((?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})"
                r"(?![0-9A-Za-z]|\.[0-9])))")
OTHERS = "|".join((EMAIL, ADDRESS, DATE, PHONE, SECRET))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once."""
    return F.transform(F.array(value), use)[0]


def permute(values: Column, choices: Column, key: str) -> Column:
    """A keyed permutation of all lists of int with values[i] < choices[i]; both are array<int> of one length."""
    half = F.floor(F.size(values) / 2).cast("int")
    first, rest = F.slice(values, 1, half), F.slice(values, half + 1, F.size(values) - half)
    first_choices, rest_choices = F.slice(choices, 1, half), F.slice(choices, half + 1, F.size(values) - half)

    def shifted(part: Column, limits: Column, other: Column, step: Column) -> Column:
        noise = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), F.array_join(choices.cast("array<string>"), ","),
                                   F.array_join(other.cast("array<string>"), ",")), 512)
        return _let(noise, lambda d: F.transform(part, lambda v, i: F.pmod(
            v + F.conv(F.substring(d, (i % 21) * 6 + 1, F.lit(6)), 16, 10).cast("int"), F.get(limits, i))))

    def step(state: Column, k: Column) -> Column:
        return F.when(k % 2 == 0, F.struct(shifted(state["a"], first_choices, state["b"], k).alias("a"), state["b"].alias("b"))) \
            .otherwise(F.struct(state["a"].alias("a"), shifted(state["b"], rest_choices, state["a"], k).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(first.alias("a"), rest.alias("b")), step,
                       lambda s: F.concat(s["a"], s["b"]))


def _characters(text: Column, key: str, letters: int = 26) -> Column:
    """Permute digits among digits and letters among the first `letters` of their case; other characters stay."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))

    def start(c: Column) -> Column:
        return F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c)

    choices = F.transform(codes, lambda c: F.when(c.between(48, 57), 10).when(start(c) != c, letters).when(c.isin(65, 97), letters).otherwise(1))
    moved = _let(codes, lambda cs: permute(F.transform(cs, lambda c: c - start(c)), choices, key))
    return F.array_join(F.zip_with(moved, codes, lambda v, c: F.char((v + start(c)).cast("long"))), "")


def _renumbered(number: Column, key: str) -> Column:
    """`number` with its digits permuted. Separators take no part, so one number has the same new digits in every notation."""
    def nth(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(number, F.lit(1), i + 1), "[^0-9]", ""))

    def put_back(digits: Column) -> Column:
        return F.array_join(F.transform(F.split(number, ""), lambda c, i: F.when(
            c.between("0", "9"), F.substring(digits, nth(i), F.lit(1))).otherwise(c)), "")

    return _let(_characters(F.regexp_replace(number, "[^0-9]", ""), key), put_back)


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits whose last one is the check digit."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, b: a + b)


def _digits(number: Column) -> Column:
    return F.regexp_replace(number, "[ -]", "")


def _private(text: Column) -> Column:
    """A pattern for the personal data in `text`: its valid card numbers, and all that `OTHERS` matches."""
    found = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in (f"({CARD})", GROUPED_CARD)])
    cards = F.filter(F.array_distinct(found), lambda c: _check_sum(_digits(c)) % 10 == 0)
    return _let(cards, lambda c: F.when(F.size(c) > 0, F.concat(
        F.lit("(?<![0-9A-Za-z.+-])(?:"), F.array_join(c, "|"), F.lit(f")(?![0-9A-Za-z])|{OTHERS}"))).otherwise(OTHERS))


def _card(number: Column, key: str) -> Column:
    """Valid card numbers become other valid ones; numbers that fail the check are no card numbers and stay."""
    changed = _renumbered(F.substring(number, F.lit(1), F.length(number) - 1), f"{key}|card")
    with_check = _let(changed, lambda c: F.concat(c, F.pmod(-_check_sum(F.concat(F.regexp_replace(c, "[ -]", ""), F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_check_sum(_digits(number)) % 10 == 0, with_check).otherwise(number)


def _address(address: Column, key: str) -> Column:
    octets = F.split(address, r"\.").cast("array<int>")
    moved = permute(octets, F.array(*[F.lit(256)] * 4), f"{key}|address")
    return F.when(F.forall(octets, lambda o: o < 256), F.array_join(moved.cast("array<string>"), ".")).otherwise(address)


def _date(date: Column, key: str) -> Column:
    """Valid dates move within their 400 years (from 1600, 2000, ...)."""
    def moved(form: str) -> Column:
        day = F.try_to_date(date, form)
        start = F.make_date((F.floor(F.year(day) / 400) * 400).cast("int"), F.lit(1), F.lit(1))
        offset = F.date_diff(day, start)
        spread = permute(F.array(F.floor(offset / DAYS[1]).cast("int"), (offset % DAYS[1]).cast("int")), F.array(*map(F.lit, DAYS)), f"{key}|date")
        return F.when(day.isNotNull() & (F.year(day) >= 400), F.date_format(_let(spread, lambda s: F.date_add(start, s[0] * DAYS[1] + s[1])), form))

    return F.coalesce(F.when(date.contains("-"), moved("yyyy-MM-dd")).when(date.contains("/"), F.coalesce(moved("MM/dd/yyyy"), moved("dd/MM/yyyy")))
                      .otherwise(moved("dd.MM.yyyy")), date)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matched `OTHERS` or `CARD`; values that fail their format's check stay as they are."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    name = F.substring_index(value, "@", 1)
    phone = F.regexp_extract(value, f"^(?:{COUNTRY})?", 0)
    return (F.when(value.contains("@"), F.concat(_characters(name, f"{key}|email"), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(whole(ADDRESS), _address(value, key)).when(whole(DATE), _date(value, key))
            .when(whole(PHONE), F.concat(phone, _renumbered(F.substring(value, F.length(phone) + 1, F.length(value)), f"{key}|phone")))
            .when(whole(CARD), _card(value, key)).otherwise(_characters(value, f"{key}|secret", letters=6)))


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """`docs` with the personal data in `column` replaced, and `n_replaced`, how many values changed.

    Replaced are e-mail names, IPv4 addresses, dates, phone numbers (not their country code), card
    numbers with a right check digit, and long hexadecimal secrets. Everything else stays to the
    character, also in texts without any; null texts stay null, with 0 values. Equal values get equal
    pseudonyms under one `key`, phone and card numbers also when they are spaced or bracketed differently.
    """
    text = F.col(column)
    rows = docs.withColumn("_private", _private(text))
    rows = rows.withColumn("_found", F.coalesce(F.regexp_extract_all(text, "_private", F.lit(0)), F.array().cast("array<string>")))
    rows = rows.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    joined = F.array_join(F.flatten(F.zip_with(F.split(text, F.col("_private")), "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return (rows.withColumn("n_replaced", changed.cast("long"))
            .withColumn(column, F.when(F.col("n_replaced") > 0, joined).otherwise(text)).drop("_private", "_found", "_new"))
