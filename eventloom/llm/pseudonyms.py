"""Personal data in texts, replaced by keyed pseudonyms of the same format.

Card numbers, phone numbers, IP addresses and dates are checked for validity and then permuted within
all values of their format by a Feistel network. A permutation maps equal values to equal pseudonyms
and different values to different ones, so records stay linked across documents, and whoever holds
the key can reverse it. E-mail addresses get a pseudonym from a keyed hash. Passwords and access keys
are worth nothing to anyone but a thief and are blanked out.

Everything is an expression of Spark SQL: a text is split at the matches of one pattern, and each
match is put back between its neighbours in its new form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8  # even, so that the two halves end up in their places

# Every alternative starts at a boundary and has no nested repetition, so that matching stays linear.
# A secret is matched with its name, which stays. In quotes it can hold spaces; without, plain words after
# "token:" or "key =" are prose or code.
ASSIGNED = r"[\x22']?[ \t]*+[:=]{1,2}+>?[ \t]*+"
QUOTED = r"(?:\x22(?:[^\x22\\\r\n]|\\.){6,}+(?=\x22)|'(?:[^'\\\r\n]|\\.){6,}+(?=')|[\x22'][^\s\x22'][^\s\x22]{5,}+)"
UNQUOTED = r"[^\s\x22'][^\s\x22]{5,}+"
PLAIN_WORD = r"[\p{L}_.]{1,30}+(?:[\s,;:!?()\[\]{}<>]|$)"
SECRET = (
    rf"(?i:(?:passw(?:or)?d|secret|token|key){ASSIGNED}{QUOTED}"
    rf"|(?:passw(?:or)?d|(?:api|access|secret|private)[_ -]?key){ASSIGNED}{UNQUOTED}"
    rf"|(?:secret|token)(?:=|{ASSIGNED}(?!{PLAIN_WORD})){UNQUOTED}"
    rf"|key{ASSIGNED}(?=[a-z_+/-]*+[0-9])(?=[\w+/.-]{{16}}){UNQUOTED})"
)
ACCESS_KEY = r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9])"
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
IP = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])"
DATE = r"(?<![\w./-])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1(?:19|20)[0-9]{2})(?!(?![Tt][0-9])[\w/-]|\.[0-9])"
PHONE = r"(?<![\w+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![\w])"
# North American numbers without "+1": neither area code nor exchange starts with 0 or 1.
NATIONAL_PHONE = r"(?<![\w+]|[0-9][./-])(?:1[ .-]?)?(?:\([2-9][0-9]{2}\)[ .-]?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![\w]|[.-][0-9])"
CARD = r"(?<![\w.])[0-9](?:[ -]?[0-9]){12,18}(?![\w])"
PERSONAL = "|".join((SECRET, ACCESS_KEY, EMAIL, IP, DATE, PHONE, NATIONAL_PHONE, CARD))

# 1900-01-01 and the 73,050 days after it: 229 * 319 days, a product that a Feistel network can permute.
FIRST_DAY, DAY_PARTS = "1900-01-01", (229, 319)


def permuted(high: Column, low: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed permutation of all pairs with ``0 <= high < sizes[0]`` and ``0 <= low < sizes[1]``.

    Returns ``struct<a, b>``. Each round adds a keyed hash of one half to the other.
    """
    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))

    def step(state: Column, i: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), sizes[0].cast("string"), sizes[1].cast("string"), i.cast("string"), state["b"].cast("string"))
        noise = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, sizes[0]).otherwise(sizes[1]).cast("long")
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + F.pmod(noise, size), size).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _digits(number: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    n = F.length(number)
    half = F.floor(n / 2).cast("int")
    size = lambda digits: F.pow(F.lit(10.0), digits).cast("long")
    out = permuted(F.substring(number, F.lit(1), half), F.substring(number, half + 1, n), (size(half), size(n - half)), key, kind)
    return F.concat(F.lpad(out["a"].cast("string"), half, "0"), F.lpad(out["b"].cast("string"), n - half, "0"))


def _luhn_sum(number: Column, doubled: int) -> Column:
    """Sum of the digits, from the right, those at odd (1) or even (0) places counted as of twice their value."""
    digits = F.reverse(F.split(number, "(?<=.)(?=.)"))
    value = lambda d, i: F.when(i % 2 == doubled, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")).cast("int")
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, d: total + d)


def _in_format(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced in order."""
    return F.array_join(F.zip_with(F.split(match, "[0-9]"), F.split(digits, "(?<=.)(?=.)"), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _date(match: Column, form: str, key: str) -> Column:
    """The pseudonym of a date written as ``form``; null if no calendar has it."""
    day = F.datediff(F.try_to_timestamp(match, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    a, b = (F.lit(size) for size in DAY_PARTS)
    out = permuted(F.floor(day / b), day % b, (a, b), key, "date")
    return F.when(day.isNotNull(), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (out["a"] * b + out["b"]).cast("int")), form))


def pseudonym(match: Column, key: str) -> Column:
    """What replaces one match of ``PERSONAL``; numbers and dates that aren't valid stay as they are."""
    whole = lambda pattern: match.rlike(f"^(?:{pattern})$")
    number = F.regexp_replace(match, "[^0-9]", "")
    octets = F.split(match, r"\.")
    part = lambda i: octets[i].cast("int")
    ip = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), (F.lit(65536), F.lit(65536)), key, "ip")
    new_ip = F.concat_ws(".", *(F.floor(ip[h] / 256).cast("string") if top else (ip[h] % 256).cast("string") for h in "ab" for top in (True, False)))
    country = F.regexp_extract(match, r"^\+[0-9]{1,3}[ .-]|^\+[0-9]|^1(?=[ .(-])", 0)
    rest = F.substring(match, F.length(country) + 1, F.length(match))
    payload = _digits(F.left(number, F.length(number) - 1), key, "card")
    check = (10 - _luhn_sum(payload, 0) % 10) % 10
    dates = [_date(match, form, key) for form in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")]
    return (
        F.when(match.contains("@") & whole(EMAIL), F.concat(F.lit("user-"), F.left(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(match)), 256), F.lit(20)), F.lit("@example.invalid")))
        .when(whole(IP), F.when(F.forall(octets, lambda o: o.cast("int") < 256), new_ip).otherwise(match))
        .when(whole(DATE), F.coalesce(*dates, match))
        .when(whole(PHONE) | whole(NATIONAL_PHONE), F.concat(country, _in_format(rest, _digits(F.regexp_replace(rest, "[^0-9]", ""), key, "phone"))))
        .when(whole(CARD), F.when(_luhn_sum(number, 1) % 10 == 0, _in_format(match, F.concat(payload, check.cast("string")))).otherwise(match))
        .otherwise(F.concat(F.regexp_extract(match, f"^[^:=]*{ASSIGNED}[\\x22']?", 0), F.lit("[removed]")))
    )


def without_personal_data(text: Column, key: str) -> Column:
    """The text with every match of ``PERSONAL`` replaced. Null stays null; a text without matches is unchanged."""
    parts, matches = F.split(text, PERSONAL, -1), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    joined = F.zip_with(parts, matches, lambda part, m: F.when(m.isNull(), part).otherwise(F.concat(part, pseudonym(m, key))))
    # Every match holds a digit, an at sign or the colon or equals sign before a secret; many texts have none of these.
    return F.when(text.rlike("[0-9@:=]"), F.array_join(joined, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in column ``text`` of every row; all other columns and rows stay as they are."""
    return docs.withColumn(text, without_personal_data(F.col(text), key))
