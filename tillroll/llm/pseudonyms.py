"""Format-preserving pseudonyms for personal numbers, dates, addresses and keys in texts.

Found values are checked (card numbers by their check digit, dates by the
calendar, addresses by their ranges) and then permuted within their format
by a keyed Feistel network: a card number becomes another valid card number,
a date another date. The permutation depends on the key alone, so equal
values get equal pseudonyms in all documents and different values never
collide. Everything is built from Spark's own functions.

| value | what is permuted |
| --- | --- |
| card number, 13 to 19 digits | all digits but the check digit, which is computed anew |
| phone number | the digits after the country code or the leading 0 |
| social security number | area, group and serial number, each within its valid range |
| date from 1901 to 2096 | the day, as ``yyyy-MM-dd``, ``dd.MM.yyyy`` or ``MM/dd/yyyy`` |
| IPv4 address | all four bytes |
| e-mail address | letters and digits before the ``@`` |
| hexadecimal key of 32 to 64 digits | all digits |
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

KEY_SETTING = "spark.tillroll.pseudonyms.key"
ROUNDS = 8
# Stands before and after each card number while a text is worked on, and twice for itself.
# Unicode keeps this code point for such internal use.
MARK = "\ufdd0"
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
_TRUNK = r"(?: ?\(0\))?"
_NEXT_DIGIT = r"(?: ?/ ?|[ .()-]{0,2})\d"
_AMERICAN = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
PHONES = (
    # With a country code, in any grouping. Where a country's numbers have one length, a number after them isn't included.
    rf"(?:\+ ?|00(?=\d{{1,3}}[ .-]))(?:(?:1|44){_TRUNK}(?:{_NEXT_DIGIT}){{10}}|(?:3[34]|41){_TRUNK}(?:{_NEXT_DIGIT}){{9}}"
    rf"|{_COUNTRY}{_TRUNK}(?:{_NEXT_DIGIT}){{7,12}})",
    rf"(?:\+?\d{{1,3}}[ .-]?)?{_AMERICAN}",
    # French: five pairs.
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
    # German and British: an area code and at least nine digits in all, but not four groups of four as on cards.
    r"(?!\d{4}(?:[ -]\d{4}){3}(?!\d))(?=\(?(?:\d[ )/-]{0,3}){8}\d)\(?0[1-9]\d{1,4}(?:\)? ?[/-] ?|\) ?| )\d(?:[ -]?\d){3,8}",
    # Spanish: nine digits, but not the end of a longer number or a round one.
    r"(?<!\d[ .,-])(?:[6-9]\d\d(?: \d{3} (?!000)\d{3}|-\d{3}-\d{3}|(?: \d\d){3}|(?:-\d\d){3})|9\d \d{3} \d\d \d\d)",
)
# What each kind of value looks like. The first kind that fits a found value is taken.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "hex": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-]|\.\d)",
    "phone": rf"(?<![\w+])(?:{'|'.join(PHONES)})(?!\d)",
    "card": f"{MARK}[0-9 -]+{MARK}",
}
ANY_VALUE = "|".join(PATTERNS.values())
# Digits with single spaces or hyphens between them, among which a card number may stand.
DIGIT_RUN = r"(?<!\d)\d(?:[ -]?\d){12,}+"
_UNMARKED = "|".join([*(p for kind, p in PATTERNS.items() if kind != "card"), DIGIT_RUN, MARK])
# A card number beside other numbers begins with a group of four digits or more that isn't a year.
_CARD_AMONG_NUMBERS = r"(?!(?:1\d|2[01])\d\d[ -])\d{4}(?:[ -]?\d){9,15}"
_CARD_GROUPS = 5
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
_FIRST_DAY = "DATE'1901-01-01'"  # 49 spans of four years (1,461 days) up to 2096, without a missing leap day


def _keyed(key: str, step: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other.cast("string")), 512)


def _whole_part(number: Column, by: Column) -> Column:
    return F.call_function("div", number, by)


def permuted_number(number: Column, rows: Column, columns: Column, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``rows * columns - 1``.

    The number is a place in a table. In turn, its row is moved by an amount
    that depends on its column, and its column by one that depends on its row.
    """

    def step(at: Column, k: Column) -> Column:
        def moved(this: Column, other: Column, size: Column) -> Column:
            return F.pmod(this + F.conv(F.substring(_keyed(key, k, other), 1, 15), 16, 10).cast("long"), size)

        even = k % 2 == 0
        return F.struct(
            F.when(even, moved(at.row, at.column, rows)).otherwise(at.row).alias("row"),
            F.when(even, at.column).otherwise(moved(at.column, at.row, columns)).alias("column"),
        )

    column = F.pmod(number, columns)
    start = F.struct(_whole_part(number, columns).alias("row"), column.alias("column"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step, lambda at: at.row * columns + at.column)


def permuted_text(text: Column, hexadecimal: Column, key: str) -> Column:
    """A keyed permutation of texts of one shape: digits stay digits, letters letters, the rest stays.

    With ``hexadecimal``, digits and the letters a to f are one alphabet.
    Each half is shifted in turn, letter by letter, by amounts that depend on the other half.
    """

    def shifted(half: Column, digest: Column) -> Column:
        def letter(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(digest, F.pmod(i, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            out = c
            for fits, letters in (
                (c.rlike("[A-Z]"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                (c.rlike("[a-z]"), "abcdefghijklmnopqrstuvwxyz"),
                (c.rlike("[0-9]"), "0123456789"),
                (hexadecimal & c.rlike("[0-9A-F]"), "0123456789ABCDEF"),
                (hexadecimal & ~text.rlike("[A-F]") & c.rlike("[0-9a-f]"), "0123456789abcdef"),
            ):
                place = F.pmod(F.instr(F.lit(letters), c) - 1 + by, F.lit(len(letters))) + 1
                out = F.when(fits, F.substr(F.lit(letters), place, F.lit(1))).otherwise(out)
            return out

        return F.when(half == "", half).otherwise(F.array_join(F.transform(F.split(half, ""), letter), ""))

    def step(at: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(
            F.when(even, shifted(at.left, _keyed(key, k, at.right))).otherwise(at.left).alias("left"),
            F.when(even, at.right).otherwise(shifted(at.right, _keyed(key, k, at.left))).alias("right"),
        )

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("left"), F.substr(text, middle + 1).alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step, lambda at: F.concat(at.left, at.right))


def _with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its last digits replaced by ``digits``, separators kept in place."""
    places = F.length(F.regexp_replace(shape, r"\D", ""))
    kept = places - F.length(digits)

    def put(at: Column, c: Column) -> Column:
        is_digit = c.rlike("[0-9]")
        return F.struct(
            F.when(is_digit, at.seen + 1).otherwise(at.seen).alias("seen"),
            F.concat(at.text, F.when(is_digit & (at.seen >= kept), F.substr(digits, at.seen - kept + 1, F.lit(1))).otherwise(c)).alias("text"),
        )

    start = F.struct(F.lit(0).alias("seen"), F.lit("").alias("text"))
    return F.aggregate(F.split(shape, ""), start, put, lambda at: at.text)


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` a valid card number."""

    def weighted(total: Column, k: Column) -> Column:
        digit = F.substr(payload, F.length(payload) - k, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(k % 2 == 0, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(payload) - 1), F.lit(0), weighted)
    return F.pmod(-total, F.lit(10)).cast("string")


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    n = F.length(digits)
    return n.between(13, 19) & (_check_digit(F.substr(digits, F.lit(1), n - 1)) == F.substr(digits, n))


def _let(bound: Column, then) -> Column:
    """``then`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(bound), then), 1)


def _marked_run(run: Column) -> Column:
    """A run of digits with marks around the card numbers in it.

    A number that stands beside a card number may look like a part of it, so
    every group of digits is tried as the first of a card number. A run
    without one is a card number if it is valid as a whole.
    """

    def marked(groups: Column) -> Column:
        def step(at: Column, k: Column) -> Column:
            def tried(n: Column) -> Column:
                return F.struct(n.alias("n"), F.array_join(F.slice(groups, k, n), "").alias("text"))

            def fits(c: Column) -> Column:
                number = F.rtrim(F.translate(c.text, "-", " "))
                return number.rlike(f"^{_CARD_AMONG_NUMBERS}$") & _is_card(number)

            first = F.get(F.filter(F.transform(F.array(*map(F.lit, range(1, _CARD_GROUPS + 1))), tried), fits), F.lit(0))
            group = F.element_at(groups, k)

            def put(card: Column) -> Column:
                return F.struct(
                    F.concat(at.text, F.coalesce(F.regexp_replace(card.text, r"^(.*\d)", f"{MARK}$1{MARK}"), group)).alias("text"),
                    F.coalesce(card.n - 1, F.lit(0)).alias("passed"),
                )

            return F.when(at.passed > 0, F.struct(at.text.alias("text"), (at.passed - 1).alias("passed"))).otherwise(_let(first, put))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("passed"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, lambda at: at.text)

    def whole(found: Column) -> Column:
        return F.when(~found.contains(MARK) & _is_card(run), F.concat(F.lit(MARK), run, F.lit(MARK))).otherwise(found)

    groups = F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0))
    return _let(F.when(run.rlike(rf"(?<!\d){_CARD_AMONG_NUMBERS}"), _let(groups, marked)).otherwise(run), whole)


def _replaced(text: Column, pattern: str, new) -> Column:
    """``text`` with ``new`` of every value that ``pattern`` finds."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.array_join(parts, "")


def _with_marked_cards(text: Column) -> Column:
    def new(value: Column) -> Column:
        return (
            F.when(value == MARK, F.lit(MARK * 2))
            .when(value.rlike(f"^(?:{DIGIT_RUN})$"), _marked_run(value))
            .otherwise(value)
        )

    return F.when(text.rlike(f"{DIGIT_RUN}|{MARK}"), _replaced(text, _UNMARKED, new)).otherwise(text)


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself where it isn't valid."""

    def card(d: Column) -> Column:
        n = F.length(d) - 1
        payload, right = F.substr(d, F.lit(1), n), F.ceil(n / 2).cast("int")
        moved = _let(
            F.lpad(permuted_number(payload.cast("long"), _power_of_ten(n - right), _power_of_ten(right), f"{key}|card").cast("string"), n, "0"),
            lambda p: F.concat(p, _check_digit(p)),
        )
        return _with_digits(F.translate(value, MARK, ""), moved)

    def phone(d: Column) -> Column:
        after_country = F.regexp_replace(F.regexp_replace(value, rf"^(?:\+ ?|00){_COUNTRY}{_TRUNK}", ""), r"\D", "")
        own = (
            F.when(value.rlike(r"^(?:\+|00)"), after_country)
            .when(value.rlike(f"{_AMERICAN}$"), F.substr(d, F.length(d) - 9))
            .otherwise(F.regexp_replace(d, "^0", ""))
        )

        def moved(own: Column) -> Column:
            n = F.length(own)
            right = F.ceil(n / 2).cast("int")
            number = permuted_number(own.cast("long"), _power_of_ten(n - right), _power_of_ten(right), f"{key}|phone")
            return _with_digits(value, F.lpad(number.cast("string"), n, "0"))

        return _let(own, moved)

    def ssn(d: Column) -> Column:
        area, group, serial = (F.substr(d, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (4, 2), (6, 4)))
        place = F.when(area > 666, area - 2).otherwise(area - 1)  # areas 1 to 899 without 666
        number = (place * 99 + group - 1) * 9999 + serial - 1
        moved = permuted_number(number, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"), f"{key}|ssn")

        def written(x: Column) -> Column:
            top = _whole_part(x, F.lit(99 * 9999))
            return F.format_string(
                "%03d-%02d-%04d",
                F.when(top >= 665, top + 2).otherwise(top + 1),
                F.pmod(_whole_part(x, F.lit(9999)), F.lit(99)) + 1,
                F.pmod(x, F.lit(9999)) + 1,
            )

        valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return F.when(valid, _let(moved, written)).otherwise(value)

    def date() -> Column:
        out = value
        for mark, shape in _DATE_FORMATS.items():
            day = F.to_date(F.try_to_timestamp(value, F.lit(shape)))
            number = F.datediff(day, F.expr(_FIRST_DAY)).cast("long")
            moved = permuted_number(number, F.lit(49).cast("long"), F.lit(1461).cast("long"), f"{key}|date")
            new = F.date_format(F.date_add(F.expr(_FIRST_DAY), moved.cast("int")), shape)
            out = F.when(value.contains(mark) & number.between(0, 49 * 1461 - 1), new).otherwise(out)
        return out

    def address() -> Column:
        half = F.lit(65_536).cast("long")
        parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
        moved = _let(
            permuted_number(number, half, half, f"{key}|ip"),
            lambda x: F.concat_ws(".", *(F.pmod(F.shiftright(x, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0))),
        )
        return F.when(F.forall(parts, lambda p: p <= 255), moved).otherwise(value)

    def email() -> Column:
        at = F.instr(value, "@")
        local = permuted_text(F.substr(value, F.lit(1), at - 1), F.lit(False), f"{key}|email")
        return F.concat(local, F.substr(value, at))

    digits = F.regexp_replace(value, r"\D", "")
    made = {
        "email": email(),
        "hex": permuted_text(value, F.lit(True), f"{key}|hex"),
        "ip": address(),
        "ssn": _let(digits, ssn),
        "date": date(),
        "phone": _let(digits, phone),
        "card": _let(digits, card),
    }
    out = value
    for kind in reversed(PATTERNS):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), made[kind]).otherwise(out)
    return out


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced, all other text and columns as they were.

    A null or empty text stays as it is, and so does a value that fails its
    check. Keep ``key`` secret: whoever has it can reverse the pseudonyms.
    """
    text = F.col("text")

    def new(value: Column) -> Column:
        return F.when(value == MARK * 2, F.lit(MARK)).otherwise(_pseudonym(value, key))

    replaced = _let(_with_marked_cards(text), lambda marked: _replaced(marked, f"{MARK}{MARK}|{ANY_VALUE}", new))
    return docs.withColumn("text", F.when(text.rlike("[0-9@]|[A-Fa-f]{32}") & text.rlike(_UNMARKED), replaced).otherwise(text))


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session's settings; without one, a random key that serves this run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and pseudonymised ``text`` of every document."""
    return pseudonymised(read_table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))
