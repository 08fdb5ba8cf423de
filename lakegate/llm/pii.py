"""Format-preserving pseudonyms for personal data in texts.

Card numbers (with a valid check digit), phone numbers, IPv4 addresses and
calendar dates are permuted within their own format by a keyed Feistel network:
a card number becomes another valid card number with the same spacing, a date
another date. The same value always gets the same pseudonym, so it stays linked
across documents, and no two values of a format share one. E-mail addresses get
a keyed name at a reserved domain.

Everything is built from column functions. A null text stays null; digits that
fail their format's check are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.operators.fence import fence

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])"
#: Country codes by how many digits follow them. Where the count varies, the longest fitting run of groups counts.
COUNTRIES = {
    "[17]|30|52|9[018]": "{10,11}?",
    "27|3[34]|41|48|61": "{9,10}?",
    "4[57]|65": "{8,9}?",
    "20|3[1269]|4[0346-9]|5[13-8]|6[02-46]|8[1246]|9[2-5]": "{6,12}",
    "2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[05-9][0-9]|9[679][0-9]": "{5,12}",
}
TRUNK = r"(?: ?\(0\))?"
#: What may stand between two digits of a phone number, unless another kind of value starts there.
GAP = rf"(?:(?:[ \u00a0./-]|[ .-]?\(|\)[ .-]?)(?!{ADDRESS}|{DATE}|[0-9]{{13}}|[0-9]{{4}}[ -][0-9]{{4,6}}[ -][0-9]{{4}}[0-9 -]))?"
ABROAD = "|".join(rf"(?:{codes}){TRUNK}(?:{GAP}[0-9]){count}(?![0-9])" for codes, count in COUNTRIES.items())
LOCAL = r"(?:1[ .-])?(?:[0-9]{3}-[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4})"
PHONE = (
    r"(?:\+[0-9]{1,3}[ -]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])|\+[0-9]{1,3}[ -][0-9]{3}[ -][0-9]{3}[ -][0-9]{4}(?![0-9])"
    rf"|(?<![0-9A-Za-z+])\+(?:{ABROAD})|(?<![0-9A-Za-z.+-]){LOCAL}(?![0-9A-Za-z]|[.-][0-9])"
)
#: The part of a phone number that stays: its country code.
PREFIX = rf"^(?:\+(?:{'|'.join(COUNTRIES)}|[0-9]{{1,3}}){TRUNK}|1[ .-])"
OTHERS = "|".join((EMAIL, PHONE, ADDRESS, DATE))
#: A run of digit groups with 13 digits or more, up to where another kind of value starts.
DIGITS = rf"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?![A-Za-z])(?:[ -](?!{OTHERS})[0-9]++(?![A-Za-z]))*+"
ANY = f"{OTHERS}|{DIGITS}"
#: First digits and further digits of the large card networks' numbers, then any number a card can have.
NETWORKS = (("[2-6]", 15), ("3[47]", 13), ("3[0689]", 12))
CARDS = (*NETWORKS, *(("[0-9]", more) for more in range(18, 11, -1)))

ROUNDS = 8
#: Dates are permuted within 1800 to 2199: 400 years have 146,097 days, which is 189 times 773.
FIRST_DAY, DATE_SIDES = "DATE'1800-01-01'", (189, 773)


def feistel(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below ``left * right``."""

    def mixed(other: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, left, right, other), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turned(acc: Column, turn: Column) -> Column:
        a, b = acc["a"], acc["b"]
        odd = turn % 2 == 1
        return F.struct(
            F.when(odd, (a + mixed(b, turn, left)) % left).otherwise(a).alias("a"),
            F.when(odd, b).otherwise((b + mixed(a, turn, right)) % right).alias("b"),
        )

    start = F.struct(F.call_function("div", value, right).alias("a"), (value % right).alias("b"))
    turns = F.array(*[F.lit(i) for i in range(1, ROUNDS + 1)])
    return F.aggregate(turns, start, turned, lambda acc: acc["a"] * right + acc["b"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length, up to 18 digits."""
    size = F.length(digits)
    half = F.floor(size / 2)
    left, right = F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), size - half).cast("long")
    return F.lpad(feistel(digits.cast("long"), left, right, key, kind).cast("string"), size, "0")


def refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(acc: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(
            F.concat(acc["out"], F.when(digit, F.substr(digits, acc["at"], F.lit(1))).otherwise(char)).alias("out"),
            (acc["at"] + digit.cast("int")).alias("at"),
        )

    return F.aggregate(F.split(shape, ""), start, put, lambda acc: acc["out"])


def card_parts(run: Column) -> Column:
    """A run of digit groups cut into the card numbers in it and the single groups between them.

    A card number starts and ends with a group and has a valid check digit. One
    in a large network's format goes before others that overlap its start.
    """
    return F.flatten(F.transform(F.array(F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0))), _cut_groups))


def _cut_groups(groups: Column) -> Column:
    """Card numbers, and the groups between them, from the digit groups of a run."""

    def card_at(_: Column, i: Column) -> Column:
        ahead = F.array(F.array_join(F.slice(groups, i + 1, F.lit(19)), ""))
        tried = F.flatten(
            F.transform(
                ahead,
                lambda a: F.array(
                    *[
                        F.struct(F.regexp_extract(a, f"^[ -]?{first}(?:[ -]?[0-9]){{{more}}}(?![0-9])", 0).alias("card"), F.lit(k < len(NETWORKS)).alias("known"))
                        for k, (first, more) in enumerate(CARDS)
                    ]
                ),
            )
        )
        valid = F.filter(tried, lambda t: (t["card"] != "") & F.call_function("luhn_check", F.regexp_replace(t["card"], "[^0-9]", "")))
        return F.get(valid, F.lit(0))

    def cut(cards: Column) -> Column:
        start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("taken"), F.lit(1).alias("at"))

        def step(acc: Column, group: Column) -> Column:
            card = F.get(cards, acc["at"] - 1)
            inside = F.size(F.regexp_extract_all(card["card"], F.lit("[0-9]+"), F.lit(0))) - 1
            better = F.exists(F.slice(cards, acc["at"] + 1, inside), lambda c: F.coalesce(c["known"], F.lit(False)))
            free = acc["taken"] == 0
            takes = free & card.isNotNull() & (card["known"] | ~better)
            return F.struct(
                F.when(takes, F.array_append(acc["parts"], card["card"])).when(free, F.array_append(acc["parts"], group)).otherwise(acc["parts"]).alias("parts"),
                F.when(takes, inside).when(free, F.lit(0)).otherwise(acc["taken"] - 1).alias("taken"),
                (acc["at"] + 1).alias("at"),
            )

        return F.aggregate(groups, start, step, lambda acc: acc["parts"])

    return F.flatten(F.transform(F.array(F.transform(groups, card_at)), cut))


def _card(found: Column, digits: Column, key: str) -> Column:
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    checks = F.array(*[F.lit(str(i)) for i in range(10)])
    whole = F.filter(F.transform(checks, lambda c: F.concat(body, c)), lambda n: F.call_function("luhn_check", n))
    return refilled(found, F.get(whole, F.lit(0)))


def _phone(found: Column, key: str) -> Column:
    prefix = F.regexp_extract(found, PREFIX, 0)
    rest = F.array(F.substr(found, F.length(prefix) + 1))
    new = F.transform(rest, lambda r: refilled(r, permuted_digits(F.regexp_replace(r, "[^0-9]", ""), key, "phone")))
    return F.concat(prefix, F.get(new, F.lit(0)))


def _address(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.")
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p.cast("long"))
    side = F.lit(65536).cast("long")
    new = F.array(feistel(value, side, side, key, "address"))
    octets = F.transform(
        new,
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]),
    )
    return F.when(F.forall(parts, lambda p: p.cast("int") <= 255), F.get(octets, F.lit(0)))


def _date(found: Column, pattern: str, key: str) -> Column:
    """Another date, where ``found`` is one; the same for every pattern.

    Days up to the 12th and later ones are permuted apart, so a date that can
    only be read month first still can.
    """
    day = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), F.expr(FIRST_DAY)).cast("long")
    left, right = (F.lit(n).cast("long") for n in DATE_SIDES)

    def date(number: Column) -> Column:
        return F.date_add(F.expr(FIRST_DAY), number.cast("int"))

    def turned(acc: Column, _: Column) -> Column:
        fits = (F.dayofmonth(date(acc)) > 12) == (F.dayofmonth(date(day)) > 12)
        return F.when(fits, acc).otherwise(feistel(acc, left, right, key, "date"))

    # Permuting on until the day fits keeps this a permutation; 64 turns always suffice in practice.
    new = F.aggregate(F.sequence(F.lit(1), F.lit(64)), feistel(day, left, right, key, "date"), turned)
    return F.when((day >= 0) & (day < DATE_SIDES[0] * DATE_SIDES[1]), F.date_format(date(new), pattern))


def _slash_date(found: Column, key: str) -> Column:
    """Day first, or month first where only that is a date."""
    return F.coalesce(_date(found, "dd/MM/yyyy", key), _date(found, "MM/dd/yyyy", key))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself where its check fails."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    name = F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(found)), 256), 1, 16)
    made = (
        F.when(found.contains("@"), F.concat(F.lit("user-"), name, F.lit("@pseudonym.invalid")))
        .when(found.contains("(") | found.startswith("+") | found.rlike(f"^{LOCAL}$"), _phone(found, key))
        .when(found.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(found, "yyyy-MM-dd", key))
        .when(found.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _slash_date(found, key))
        .when(found.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), _date(found, "dd.MM.yyyy", key))
        .when(found.contains("."), _address(found, key))
        .when((F.length(digits) >= 13) & F.call_function("luhn_check", digits), _card(found, digits, key))
    )
    return F.coalesce(made, found)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` replaced, other columns as they are.

    Adds ``n_pseudonyms``, how many values were replaced.
    """
    others = [c for c in docs.columns if c not in (text, "n_pseudonyms")]
    found = fence(
        docs.select(*[docs[c] for c in others], docs[text].alias("__text"), F.regexp_extract_all(docs[text], F.lit(ANY), F.lit(0)).alias("__found"))
    )
    digits = F.lit(f"^(?:{DIGITS})$")
    parts = F.transform("__found", lambda m: F.when(F.regexp_like(m, digits), card_parts(m)).otherwise(F.array(m)))
    cut = fence(found.withColumn("__parts", parts))
    made = fence(cut.withColumn("__made", F.transform("__parts", lambda parts: F.transform(parts, lambda p: pseudonym(p, key)))))
    between = F.split("__text", ANY)
    woven = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("t"), F.col("__made").alias("m")), lambda p: F.concat(F.array(p["t"]), F.coalesce(p["m"], F.array().cast("array<string>"))))), "")
    changed = F.size(F.filter(F.arrays_zip(F.flatten("__parts").alias("a"), F.flatten("__made").alias("b")), lambda p: p["a"] != p["b"]))
    return made.select(
        *[F.col(f"`{c}`") for c in others],
        F.when(F.size("__found") > 0, woven).otherwise(F.col("__text")).alias(text),
        F.greatest(changed, F.lit(0)).cast("long").alias("n_pseudonyms"),
    )
