"""Format-preserving pseudonyms for personal numbers and dates in text.

Numbers that pass their validation (payment cards by check digit, IPv4
addresses by range, bank accounts by check number, calendar dates by the calendar,
phone and social security numbers by shape) are replaced by others of the same format.  The
replacement is a keyed Feistel permutation of the values of that format, so
equal values get equal pseudonyms in every document, different values stay
different, and the holder of the key can undo it.  (Where a number of four digits
stands directly before a card, the check digit tells where the card begins; one such
pseudonym in ten can be read both ways and may not be undone.)  A date with slashes is
read month first if it can be, else day first, and stays so.  E-mail addresses, IPv6
addresses, passwords and access keys get keyed one-way pseudonyms of a fixed shape.

Everything is a Spark SQL expression: texts without a digit or an @ are passed on
after one cheap test, and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ISO = r"(?<![\d.-])\d{4}-\d{2}-\d{2}(?![\d-])"
_DOTTED = r"(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\.?\d)"
_SLASHED = r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
_IPV4 = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
_SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
_NUMBERS = "|".join([_ISO, _DOTTED, _SLASHED, _IPV4, _SSN, _PHONE])
_UNBROKEN = r"\d{13,19}(?!\d)"
_SIX = r"\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)"
#: Four or more groups of four digits; a year, a security code or another card can be among them.
_FOURS = rf"\d{{4}}(?:[ -](?!{_NUMBERS}|{_SIX})\d{{4}}(?!\d)){{3,}}+(?:[ -](?!{_NUMBERS})\d{{3}}(?!\d))?"
#: Any other spacing, up to where another number begins.
_SPACED = rf"\d(?:(?:[ -](?!{_NUMBERS}|{_UNBROKEN}|{_SIX}|{_FOURS}))?\d){{12,18}}(?!\d)"
_CARD = rf"(?<!\d)(?:{_UNBROKEN}|{_SIX}|{_FOURS}|{_SPACED})"
#: Phone numbers with a country code and any grouping, up to where another number begins.
_ABROAD = rf"(?<![\d+])\+(?:\d{{8,15}}(?!\d)|\d{{1,3}}(?:[ .-](?!{_NUMBERS}|{_UNBROKEN}|{_SIX}|{_FOURS})\(?\d{{1,5}}\)?(?!\d)){{2,5}})"
_LABEL = r"\.[A-Za-z0-9-]{1,63}"
#: More labels than a host name can have are taken without a look back, as each step back would need room on the stack.
_EMAIL = rf"(?<![\w.%+-])[A-Za-z0-9._%+-]{{1,64}}+@[A-Za-z0-9-]{{1,63}}(?:(?:{_LABEL}){{127,}}+|(?:{_LABEL}){{0,126}}\.[A-Za-z]{{2,24}})"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Eight groups, or fewer around :: in the ranges of public and private addresses.
_IPV6 = (
    rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}"
    rf"|(?:[23][0-9A-Fa-f]{{3}}|[Ff][CcDd][0-9A-Fa-f]{{2}}|[Ff][Ee]80)(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])"
)
#: Every group after the first has a digit, so that a word behind the number is not taken.
_IBAN = (
    r"(?<![A-Za-z0-9])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)
_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
_SECRET_NAME = r"(?i:passw(?:or)?d|secret|token|api[_-]?key)"
#: What stands between the name of a secret and its value, quotes as in JSON included.
_GIVEN = r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
_SIGNS = r"A-Za-z+/_!@#$%^&*~.-"
_SECRET = rf"{_SECRET_NAME}{_GIVEN}(?:(?=[{_SIGNS}]{{0,64}}\d)[0-9{_SIGNS}]{{8,}}+|[0-9A-Za-z+/_-]{{12,}}+)"
_ALL = "|".join([_ISO, _DOTTED, _SLASHED, _IPV6, _IPV4, _SSN, _PHONE, _ABROAD, _CARD, _EMAIL, _KEY, _IBAN, _SECRET])
_ANY = rf"[0-9@]|[A-Fa-f]:[A-Fa-f:]|{_SECRET_NAME}{_GIVEN}"

#: Days from 1900-01-01 to 2099-12-31, as the product of two factors.
_DAYS = (17, 4297)
_ROUNDS = 8
#: A key for trials; pseudonyms that must not be undone need a secret one.
DEFAULT_KEY = "set a secret key of your own"


def _keyed(key: str, *parts: Column) -> Column:
    """A keyed SHA-256 digest of the parts, in hexadecimal."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def permute(value: Column, left: Column | int, right: Column | int, key: str, kind: str, reverse: bool = False) -> Column:
    """Permute the numbers from 0 to left * right - 1 with a keyed Feistel network.

    The value splits into value div right and value mod right; each round adds
    a keyed function of one part to the other, modulo that part's size.
    """
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))
    moved = _permute_parts(F.floor(value / right).cast("long"), value % right, left, right, key, kind, reverse)
    return F.transform(F.array(moved), lambda s: s["l"] * right + s["r"])[0]


def _permute_parts(l: Column, r: Column, left: Column, right: Column, key: str, kind: str, reverse: bool) -> Column:
    """The Feistel network on the two parts of a value, l below left and r below right, as a struct of both."""
    def turn(state: Column, i: Column) -> Column:
        def shifted(part: Column, other: Column, size: Column) -> Column:
            digest = _keyed(key, F.lit(kind), i.cast("string"), size.cast("string"), other.cast("string"))
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size
            return F.pmod(part - shift if reverse else part + shift, size)

        return F.when(i % 2 == 1, F.struct(shifted(state["l"], state["r"], left).alias("l"), state["r"].alias("r"))).otherwise(
            F.struct(state["l"].alias("l"), shifted(state["r"], state["l"], right).alias("r"))
        )

    rounds = F.sequence(F.lit(_ROUNDS), F.lit(1), F.lit(-1)) if reverse else F.sequence(F.lit(1), F.lit(_ROUNDS))
    return F.aggregate(rounds, F.struct(l.alias("l"), r.alias("r")), turn)


def _permute_digits(digits: Column, key: str, kind: str, reverse: bool) -> Column:
    """Permute a string of 2 to 34 digits among the strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    parts = [F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, rest).cast("long")]
    moved = _permute_parts(*parts, power(half), power(rest), key, kind, reverse)
    padded = lambda part, n: F.lpad(part.cast("string"), n, F.lit("0"))
    return F.transform(F.array(moved), lambda s: F.concat(padded(s["l"], half), padded(s["r"], rest)))[0]


def _refill(shape: Column, digits: Column) -> Column:
    """The shape with its digits replaced, in order, by the given ones."""
    def step(state: Column, c: Column) -> Column:
        is_digit = c.rlike("^[0-9]$")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["i"], F.lit(1))).otherwise(c)).alias("out"),
            (state["i"] + is_digit.cast("int")).alias("i"),
        )

    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("i")), step, lambda s: s["out"])


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(found: Column, key: str, reverse: bool) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card", reverse)
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: _luhn(F.concat(body, c.cast("string"))))
    return F.when(_luhn(digits), _refill(found, F.concat(body, F.element_at(check, 1).cast("string"))))


def _is_row(found: Column) -> Column:
    """Whether a match has more digits in groups of four than one card of 16."""
    return found.rlike(r"^\d{4}(?:[ -]\d{4}){3,}+[ -]\d{3}$|^\d{4}(?:[ -]\d{4}){4,}+$")


def _part(groups: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(groups, first, size), "")


def _cards_in_row(groups: Column) -> Column:
    """First group and number of groups of every card in a row, from the left; a card of 16 digits goes before one of 19."""
    def size_at(i: Column) -> Column:
        valid = lambda n, length: (F.length(digits(n)) == length) & _luhn(digits(n))
        digits = lambda n: F.regexp_replace(_part(groups, i, F.lit(n)), "[^0-9]", "")
        return F.when(valid(4, 16), 4).when(valid(5, 19), 5).otherwise(0)

    sizes = F.transform(F.sequence(F.lit(1), F.size(groups) - 3), lambda i: F.struct(i.alias("first"), size_at(i).alias("size")))
    free = lambda kept: F.coalesce(F.get(kept, F.size(kept) - 1)["first"] + F.get(kept, F.size(kept) - 1)["size"], F.lit(1))
    return F.aggregate(
        F.filter(sizes, lambda c: c["size"] > 0),
        F.array().cast("array<struct<first:int,size:int>>"),
        lambda kept, c: F.when(c["first"] >= free(kept), F.concat(kept, F.array(c))).otherwise(kept),
    )


def _row(found: Column, key: str, reverse: bool) -> Column:
    groups = F.split(found, "(?=[ -])")

    def step(state: Column, c: Column) -> Column:
        before = _part(groups, state["free"], c["first"] - state["free"])
        made = _card(_part(groups, c["first"], c["size"]), key, reverse)
        return F.struct(F.concat(state["out"], before, made).alias("out"), (c["first"] + c["size"]).alias("free"))

    rest = lambda s: F.concat(s["out"], _part(groups, s["free"], F.size(groups)))
    return F.aggregate(_cards_in_row(groups), F.struct(F.lit("").alias("out"), F.lit(1).alias("free")), step, rest)


def _date(found: Column, pattern: str, key: str, reverse: bool) -> Column:
    day = F.datediff(F.try_to_date(found, pattern), F.lit("1900-01-01").cast("date")).cast("long")
    moved = F.date_add(F.lit("1900-01-01").cast("date"), permute(day, *_DAYS, key, "date", reverse).cast("int"))
    return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), F.date_format(moved, pattern))


def _slashed(found: Column, key: str, reverse: bool) -> Column:
    """A date such as 12/31/1984.  One that can only be read day first is permuted again until the new one can, too."""
    day = F.datediff(F.try_to_date(found, "dd/MM/yyyy"), F.lit("1900-01-01").cast("date")).cast("long")
    date = lambda n: F.date_add(F.lit("1900-01-01").cast("date"), n.cast("int"))
    # two days in five are below the 13th, so that 80 steps are always enough
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(80)),
        F.struct(day.alias("day"), F.lit(False).alias("done")),
        lambda s, _: F.when(s["done"], s).otherwise(
            F.transform(
                F.array(permute(s["day"], *_DAYS, key, "date", reverse)),
                lambda n: F.struct(n.alias("day"), (F.dayofmonth(date(n)) > 12).alias("done")),
            )[0]
        ),
        lambda s: s["day"],
    )
    day_first = F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), F.date_format(date(walked), "dd/MM/yyyy"))
    return F.when(F.try_to_date(found, "MM/dd/yyyy").isNotNull(), _date(found, "MM/dd/yyyy", key, reverse)).otherwise(day_first)


def _mod_97(account: Column) -> Column:
    """The remainder by 97 of digits and capital letters, letters counting from 10."""
    step = lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(account, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


def _iban(found: Column, key: str, reverse: bool) -> Column:
    """The digits of a bank account permuted, with new check digits; country and letters stay.

    If it is no account, a card may stand behind two letters and two digits.
    """
    plain, tail = F.replace(found, F.lit(" "), F.lit("")), F.substring(found, F.lit(5), F.length(found))
    digits = F.regexp_replace(tail, "[^0-9]", "")
    moved = _refill(tail, _permute_digits(digits, key, "iban", reverse))
    country = F.substring(found, 1, 2)
    check = 98 - _mod_97(F.concat(F.replace(moved, F.lit(" "), F.lit("")), country, F.lit("00")))
    valid = _mod_97(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))) == 1
    return F.when(valid, F.concat(country, F.lpad(check.cast("string"), 2, "0"), moved)).when(
        tail.rlike("^[0-9 ]{13,24}$"), F.concat(F.substring(found, 1, 4), _card(tail, key, reverse))
    )


def _ipv6(found: Column, key: str) -> Column:
    """A private address made from the digest of this one; other ways to write an address give other pseudonyms."""
    digest = F.concat(F.lit("fd"), F.substring(_keyed(key, F.lit("ipv6"), F.lower(found)), 1, 30))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substring(digest, i * 4 + 1, F.lit(4))), ":")


def _ipv4(found: Column, key: str, reverse: bool) -> Column:
    parts = F.split(found, r"\.")
    octets = [parts[i].cast("int") for i in range(4)]
    value = sum((o.cast("long") * 256 ** (3 - i) for i, o in enumerate(octets[1:], 1)), octets[0].cast("long") * 256**3)
    moved = permute(value, 65536, 65536, key, "ipv4", reverse)
    dotted = F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.floor(moved / F.pow(F.lit(2), s)) % 256)
    return F.when(F.greatest(*octets) < 256, F.array_join(F.transform(dotted, lambda o: o.cast("string")), "."))


def _phone(found: Column, key: str, reverse: bool) -> Column:
    country = F.regexp_extract(found, r"^(\+\d{1,3}(?=[ .(-]))?", 0)
    local = F.substring(found, F.length(country) + 1, F.length(found))
    digits = F.regexp_replace(local, "[^0-9]", "")
    return F.concat(country, _refill(local, _permute_digits(digits, key, "phone", reverse)))


def _letters(digest: Column) -> Column:
    return F.translate(digest, "0123456789", "ghijklmnop")


def pseudonym(found: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of one matched value, or the value itself if it is not valid.  ``reverse`` restores numbers and dates."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    one_way = lambda made: F.lit(None).cast("string") if reverse else made
    secret = F.regexp_extract(found, f"^{_SECRET_NAME}{_GIVEN}", 0)
    n_digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    email = _keyed(key, F.lit("email"), F.lower(found))
    new = (
        F.when(whole(r"\d{4}-\d{2}-\d{2}"), _date(found, "yyyy-MM-dd", key, reverse))
        .when(whole(r"\d{2}\.\d{2}\.\d{4}"), _date(found, "dd.MM.yyyy", key, reverse))
        .when(whole(r"\d{2}/\d{2}/\d{4}"), _slashed(found, key, reverse))
        .when(secret != "", one_way(F.concat(secret, F.substring(_keyed(key, F.lit("secret"), F.substring(found, F.length(secret) + 1, F.length(found))), 1, 24))))
        .when(found.startswith("+") & ~whole(_PHONE), F.when(n_digits.between(8, 15) & found.rlike(r"\d{3}"), _phone(found, key, reverse)))
        .when(whole(r"(?:\d{1,3}\.){3}\d{1,3}"), _ipv4(found, key, reverse))
        .when(whole(r"\d{3}-\d{2}-\d{4}"), _refill(found, _permute_digits(F.replace(found, F.lit("-"), F.lit("")), key, "ssn", reverse)))
        .when(whole(r"[+(\d][\d ().+-]*[ .-]\d{3}[ .-]\d{4}") & (n_digits <= 13) & found.rlike(r"^\+|^\(|^\d{3}[ .-]\d{3}[ .-]\d{4}$"), _phone(found, key, reverse))
        .when(_is_row(found), _row(found, key, reverse))
        .when(whole(r"[\d -]+"), _card(found, key, reverse))
        .when(found.contains("@"), one_way(F.concat(_letters(F.substring(email, 1, 10)), F.lit("@"), _letters(F.substring(email, 11, 8)), F.lit(".example"))))
        .when(found.startswith("AKIA"), one_way(F.concat(F.lit("AKIA"), F.upper(F.substring(_keyed(key, F.lit("key"), found), 1, 16)))))
        .when(found.contains(":"), one_way(_ipv6(found, key)))
        .otherwise(_iban(found, key, reverse))
    )
    return F.coalesce(new, found)


def pseudonymise(
    documents: DataFrame, key: str, text_column: str = "text", count_column: str | None = None, reverse: bool = False
) -> DataFrame:
    """The same rows and columns, with personal values in the text replaced.

    A NULL text stays NULL; repeated rows stay, with equal pseudonyms.  With ``count_column``, a column of that name (it
    replaces one that exists) holds the number of values replaced.
    """
    text = F.col(text_column)
    taken = {c.lower() for c in documents.columns}
    temp = next(n for n in (f"found_{i}" for i in range(len(taken) + 1)) if n not in taken)
    match = F.when(text.rlike(_ANY), F.regexp_extract_all(text, F.lit(_ALL), F.lit(0)))
    found = documents.withColumn(temp, match)
    found = found.withColumn(
        temp,
        F.when(F.size(temp) > 0, F.transform(temp, lambda m: F.struct(m.alias("old"), pseudonym(m, key, reverse).alias("new")))),
    )
    joined = F.array_join(
        F.zip_with(F.split(text, _ALL, -1), F.col(temp)["new"], lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    values = lambda m: F.when(_is_row(m["old"]), F.size(_cards_in_row(F.split(m["old"], "(?=[ -])")))).otherwise(1)
    changed = F.filter(F.col(temp), lambda m: m["old"] != m["new"])
    count = F.coalesce(F.aggregate(changed, F.lit(0), lambda n, m: n + values(m)), F.lit(0)).cast("long")
    columns = [
        (F.when(F.col(temp).isNotNull(), joined).otherwise(text)).alias(c) if c == text_column else F.col(c)
        for c in documents.columns
        if c != count_column
    ]
    return found.select(*columns, *([F.when(F.col(temp).isNull(), F.lit(0).cast("long")).otherwise(count).alias(count_column)] if count_column else []))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every document of a folder's ``documents`` table with personal values replaced, and how many were."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pseudonymise(documents, key, count_column="n_replaced")
