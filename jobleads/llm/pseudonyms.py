"""Format-preserving pseudonyms for personal data in text.

Card numbers, telephone numbers, social security numbers, IPv4 addresses and
dates are replaced by other values of the same format: same length, same
separators, still valid (check digit, octets, calendar).  A keyed Feistel
network permutes each format's values, so a value gets the same pseudonym
wherever it occurs, two values never get the same one, and documents stay
linked.  Mail addresses have no fixed format; their name becomes a keyed hash.

Numbers that fail validation (no check digit, impossible date, octet above
255, a part of a social security number that is never issued) are not personal
data and stay.  A card number may stand between other numbers, such as its
expiry date or security code: only the groups with a valid check digit change.
Longer runs of numbers are read in pieces of up to 64 digits.
A telephone number gets the same digits with and without its country code.

Everything is made of SQL functions: one pass over the table, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidates by shape, for Java's regular expressions.  Order matters where two could start at one place.
MAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}+"
ADDRESS = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9A-Za-z])"
DATE = r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![/-]?[0-9A-Za-z])"
SOCIAL = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9A-Za-z])"
# A telephone number's groups may be set apart by blanks, so it could run on into the number after it.  First choice
# is a reading whose groups begin no other candidate, decimal, version or time.
CARD_GROUPS = r"[0-9]{4}(?:[ -][0-9]{4}){3}(?![ -]?[0-9])|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}(?![ -]?[0-9])"
BEGINS_ANOTHER = rf"{ADDRESS}|{DATE}|{SOCIAL}|[0-9]+[.:][0-9]"
# A run of numbers that may hold card numbers; which groups are one, the check digit tells.
CARD = rf"(?<![\w-])[0-9](?:(?! (?:{BEGINS_ANOTHER}))[ -]?[0-9]){{12,63}}(?!-?[0-9A-Za-z])"
PREFIX = r"(?<!\w)\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
GROUP = r"[ .-]?[0-9]{2,4}"
OWN_GROUP = rf"(?! (?:{BEGINS_ANOTHER}|{CARD_GROUPS})){GROUP}"
PHONE = (
    r"(?<!\w)\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z])"
    rf"|{PREFIX}(?:{OWN_GROUP}){{2,3}}(?![0-9A-Za-z])"
    rf"|{PREFIX}(?:{GROUP}){{2,3}}(?![0-9A-Za-z])"
    r"|(?<!\w)\([0-9]{3}\)[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
    r"|(?<![\w.-])[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}(?![.-]?[0-9A-Za-z])"
)
# All but mail addresses begin with one of a few characters, so that one look passes over any other place in a text.
NUMBER = rf"(?=[0-9+(])(?:{'|'.join((ADDRESS, DATE, PHONE, SOCIAL, CARD))})"
CANDIDATE = f"{MAIL}|{NUMBER}"

ROUNDS = 8
# Days change places within their era, so that dates of living people stay plausible: first day, and two factors of the number of days.
ERAS = (("0001-01-01", 665, 1_043), ("1900-01-01", 300, 244), ("2100-06-01", 304, 9_491))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feistel(left: str, right: str, left_size: str, right_size: str, key: str, tweak: str) -> str:
    """SQL for a keyed permutation of the pairs (left, right), each below its size.

    Each round adds a keyed hash of one half to the other, modulo its size, and
    swaps them; an even number of rounds puts both back in place."""
    digest = f"sha2(concat_ws('|', {_text(key)}, {tweak}, i, s.r), 256)"
    amount = f"cast(conv(substring({digest}, 1, 15), 16, 10) as bigint)"
    size = f"if(i % 2 = 1, {left_size}, {right_size})"
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('l', {left}, 'r', {right}), "
        f"(s, i) -> named_struct('l', s.r, 'r', pmod(s.l + pmod({amount}, {size}), {size})))"
    )


def _digits_permuted(digits: str, key: str, kind: str) -> str:
    """SQL: another string of as many digits."""
    return (
        f"element_at(transform(array(length({digits})), n -> element_at(transform(array("
        + feistel(
            f"cast(left({digits}, n div 2) as bigint)", f"cast(substring({digits}, n div 2 + 1) as bigint)",
            "cast(power(10, n div 2) as bigint)", "cast(power(10, n - n div 2) as bigint)", key, f"concat('{kind}', n)",
        )
        + "), p -> concat(lpad(p.l, n div 2, '0'), lpad(p.r, n - n div 2, '0'))), 1)), 1)"
    )


def _luhn_sum(digits: str, doubled: int) -> str:
    """SQL: sum of the digits, every other one from the right doubled; ``doubled`` is 1 to start with the last."""
    digit = f"cast(substring({digits}, -i, 1) as int)"
    return (
        f"aggregate(sequence(1, length({digits})), 0, (t, i) -> t + "
        f"if(i % 2 = {doubled}, {digit} * 2 - if({digit} > 4, 9, 0), {digit}))"
    )


def _refilled(original: str, digits: str) -> str:
    """SQL: ``original`` with its digits replaced, in order, by ``digits``; all else stays in place."""
    return f"array_join(zip_with(split({original}, '[0-9]', -1), split({digits}, ''), (a, b) -> concat(a, coalesce(b, ''))), '')"


def pseudonym(m: str, key: str) -> str:
    """SQL: what replaces the candidate ``m``; ``m`` itself where it fails validation."""
    digits = f"regexp_replace({m}, '[^0-9]', '')"
    bind = lambda value, name, body: f"element_at(transform(array({value}), {name} -> {body}), 1)"

    mail = f"concat('u', left(sha2(concat_ws('|', {_text(key)}, 'mail', lower({m})), 256), 16), '@example.com')"

    octets = f"transform(split({m}, '[.]'), o -> cast(o as bigint))"
    pair = feistel("o[0] * 256 + o[1]", "o[2] * 256 + o[3]", "65536L", "65536L", key, "'address'")
    address = bind(octets, "o", f"if(exists(o, x -> x > 255), {m}, " + bind(
        pair, "p", "concat_ws('.', p.l div 256, p.l % 256, p.r div 256, p.r % 256)") + ")")

    iso = f"regexp_replace({m}, '^(..)[./](..)[./](....)$', '$3-$2-$1')"
    shown = lambda when: (
        f"case when {m} like '____-%' then date_format({when}, 'yyyy-MM-dd') "
        f"when {m} like '__.%' then date_format({when}, 'dd.MM.yyyy') else date_format({when}, 'dd/MM/yyyy') end"
    )
    moved = lambda first, a, b: bind(f"cast(datediff(day, date'{first}') as bigint)", "d", bind(
        feistel(f"d div {b}", f"d % {b}", f"{a}L", f"{b}L", key, "'date'"), "p", f"date_add(date'{first}', cast(p.l * {b} + p.r as int))"))
    eras = " ".join(f"when day >= date'{era[0]}' then {moved(*era)}" for era in reversed(ERAS))
    date = bind(f"try_cast({iso} as date)", "day", f"coalesce({bind(f'case {eras} end', 'w', shown('w'))}, {m})")

    # A country code, or at least its first digit, stays.
    phone = bind(digits, "d", bind(
        f"least(10, length(d) - if({m} like '+%', 1, 0))", "k",
        _refilled(m, f"concat(left(d, length(d) - k), {_digits_permuted('right(d, k)', key, 'phone')})")))

    # Areas 000 and 666, group 00 and serial 0000 are never issued; the other values change places.
    issued = feistel("(n[0] - if(n[0] > 666, 2, 1)) * 99 + n[1] - 1", "n[2] - 1", f"{998 * 99}L", "9999L", key, "'social'")
    shown_number = (
        "concat_ws('-', lpad(p.l div 99 + if(p.l div 99 >= 665, 2, 1), 3, '0'), lpad(p.l % 99 + 1, 2, '0'), lpad(p.r + 1, 4, '0'))")
    social = bind(f"transform(split({m}, '-'), x -> cast(x as bigint))", "n",
                  f"if(n[0] in (0, 666) or n[1] = 0 or n[2] = 0, {m}, {bind(issued, 'p', shown_number)})")

    body = _digits_permuted("left(d, length(d) - 1)", key, "card")
    with_check = bind(body, "c", f"concat(c, pmod(-{_luhn_sum('c', 1)}, 10))")
    # Whole groups of 13 to 19 digits with a valid check digit; where two overlap, the one nearer to the usual 16 digits.
    edge = lambda i, before, after: f"concat(' ', {m}, ' ') rlike concat('^.{{', {i} - {before}, '}}{after}')"
    spans = (
        f"flatten(transform(filter(sequence(1, length({m}) - 12), i -> {edge('i', 1, '[ -][0-9]')}), a -> "
        f"transform(filter(sequence(a + 12, least(a + 36, length({m}))), i -> {edge('i', 0, '[0-9][ -]')}), b -> "
        f"struct(a, b, regexp_replace(substring({m}, a, b - a + 1), '[^0-9]', '') as d))))"
    )
    valid = f"filter(filter({spans}, x -> length(x.d) between 13 and 19), x -> {_luhn_sum('x.d', 0)} % 10 = 0)"
    ranked = f"array_sort(transform({valid}, x -> struct(abs(length(x.d) - 16) as off, x.a, x.b, x.d)))"
    apart = bind(ranked, "v", (
        "array_sort(transform(aggregate(v, filter(v, x -> false), (c, x) -> "
        "if(exists(c, y -> y.a <= x.b and x.a <= y.b), c, concat(c, array(x)))), x -> struct(x.a, x.b, x.d)))"))
    changed = bind("x.d", "d", _refilled(f"substring({m}, x.a, x.b - x.a + 1)", with_check))
    card = (
        f"aggregate({apart}, named_struct('done', '', 'at', 0), (t, x) -> named_struct("
        f"'done', concat(t.done, substring({m}, t.at + 1, x.a - t.at - 1), {changed}), 'at', x.b), "
        f"t -> concat(t.done, substring({m}, t.at + 1)))"
    )

    return (
        f"case when {m} like '%@%' then {mail} "
        f"when {m} rlike '^[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}$' then {address} "
        f"when {m} rlike '^([0-9]{{4}}-..-..|..[.]..[.]....|../../....)$' then {date} "
        f"when {m} rlike '^([+(]|[0-9]{{3}}[.-][0-9]{{3}}[.-][0-9]{{4}}$)' then {phone} "
        f"when {m} rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then {social} "
        f"else {card} end"
    )


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text_column`` replaced, and how many values were.

    ``key`` decides all pseudonyms; keep it secret and unchanged for tables that
    must stay linked.  It is part of the query plan: where plans or event logs are
    kept, hide it with Spark's ``spark.sql.redaction.string.regex``.  Null texts stay null with count 0.  A column named
    ``count_column`` is replaced.
    """
    text = f"`{text_column}`"
    columns = [c for c in docs.columns if c != count_column]
    # Without an at sign there is no mail address, and no word has to be read for one.
    search = lambda pattern: f"regexp_extract_all({text}, {_text(pattern)}, 0)"
    found = docs.select(
        *[F.col(f"`{c}`") for c in columns],
        F.expr(f"if(contains({text}, '@'), {search(CANDIDATE)}, {search(NUMBER)})").alias("__found"),
    )
    new = found.withColumn("__new", F.expr(f"transform(__found, m -> {pseudonym('m', key)})"))
    # The text between the candidates, interleaved with what replaces them.
    joined = F.expr(
        f"if(size(__found) > 0, array_join(zip_with(split({text}, {_text(CANDIDATE)}, -1), __new, "
        f"(a, b) -> concat(a, coalesce(b, ''))), ''), {text})"
    )
    count = F.expr("coalesce(size(filter(zip_with(__found, __new, (a, b) -> a <> b), x -> x)), 0)")
    return new.select(
        *[joined.alias(c) if c == text_column else F.col(f"`{c}`") for c in columns],
        F.greatest(count, F.lit(0)).alias(count_column),
    )
