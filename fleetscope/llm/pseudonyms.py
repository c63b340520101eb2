"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass the checks of their kind, and addresses and secrets, are
replaced by values of the same format: a keyed Feistel network permutes the set of all
values of that format. So a text keeps its length and shape, equal values stay equal
across documents, different ones stay different, and only the key leads back.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable
from datetime import date
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.tables import text_session

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: Country codes of phone numbers by the fewest and most digits that follow them.
COUNTRIES = {
    (10, 10): "1 7 30 52 90 91 98",
    (9, 9): "27 31 33 34 40 41 48 56 61 84 212 213 351 380 420 421 966 971 972",
    (8, 8): "45 47 65 216 371 372 852 853",
    (8, 9): "32 36 51 359 370 385 386",
    (7, 9): "353",
    (7, 10): "46 44",
    (8, 10): "20 57 58 60 62 63 64 66 81 82 92 93 94 95",
    (10, 11): "54 55 86",
    (5, 11): "49 39 352 358",
    (4, 13): "43",
    (6, 12): "53 21[0-9] 22[0-9] 23[0-9] 24[0-9] 25[0-9] 26[0-9] 29[0-9] 35[0-9] 37[0-9] 38[0-9] 42[0-9] 50[0-9] 59[0-9] 67[0-9] 68[0-9] 69[0-9] 80[08] 85[0-9] 87[08] 88[0-9] 96[0-9] 97[0-9] 99[0-9]",
}
CODE = "|".join(code for codes in COUNTRIES.values() for code in codes.split())
#: A number with its country: groups are parted by blanks, hyphens and slashes, or by dots.
#: The domestic zero, as in +49 (0)30, is no part of the number.
ABROAD = rf"(?=\+|00(?:{CODE})[ ./(-])(?:\+|00)(?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})(?: ?\(0\))?(?:(?:[ /-]?\(|\)[ /-]?|[ /-])?[0-9]|(?<=[0-9])\.[0-9]){{{least},{most}}}" for (least, most), codes in COUNTRIES.items()
) + r")(?!\.?[0-9])"
COUNTRY = re.compile(rf"(?:\+|00)(?:{CODE})(?: ?\(0\))?")
#: The first four digits of card numbers by the ranges of payment networks, which tell
#: numbers in groups from rows of years and other short numbers.
ISSUER = "(?:2[2-7]|[3-6][0-9]|8[12]|97)[0-9]{2}"
#: What secrets of well-known services begin with.
ISSUED = "AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|sk-|xox[abps]-"
#: The kinds of values, in the order in which they are tried at a place.
KINDS = {
    # with its name, which tells a secret from other long words
    "named_secret": r"(?i:key|secret|token|password|passwd|pwd)[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])",
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    # but for identifiers of the usual 36 characters, which are no secrets by themselves
    "secret": r"(?<![A-Za-z0-9+/_.-])(?![0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![\w-]))[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "address": r"(?<![\d.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![\d/-])",
    "phone": rf"(?<![\w.]){ABROAD}",
    "domestic_phone": r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\d)",
    "social": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": rf"(?<![\w.])(?:[0-9]{{13,19}}|{ISSUER}(?:(?: [0-9]{{4}}){{3}}|(?:-[0-9]{{4}}){{3}}| [0-9]{{6}} [0-9]{{4,5}}|-[0-9]{{6}}-[0-9]{{4,5}}|(?: [0-9]{{3}}){{3}}|(?:-[0-9]{{3}}){{3}}))(?!\d)",
    # after the shorter ones, as the last three digits may be a number of their own
    "long_card": rf"(?<![\w.]){ISSUER}(?:(?: [0-9]{{4}}){{3}} |(?:-[0-9]{{4}}){{3}}-)[0-9]{{3}}(?!\d)",
}
FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
EACH = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
#: Every kind holds one of these.
HINT = re.compile(r"[0-9@]|[A-Za-z+/_-]{20}")


def permuted(value: int, size: int, key: bytes) -> int:
    """The image of `value` under a keyed permutation of range(size).

    A balanced Feistel network permutes the next larger range of an even number of bits;
    values that land outside the range go through it again until they are inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, count = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            drawn = hashlib.shake_256(key + bytes([turn]) + right.to_bytes(count, "big")).digest(count)
            left, right = right, left ^ (int.from_bytes(drawn, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permuted_digits(digits: str, key: bytes) -> str:
    return str(permuted(int(digits), 10 ** len(digits), key)).zfill(len(digits)) if digits else digits


def permuted_letters(text: str, key: bytes) -> str:
    """ASCII letters and digits go to others of their kind and case; hexadecimal text
    stays hexadecimal, and all else stays as it is."""
    low = "0123456789abcdef"
    if re.fullmatch("[0-9a-f]{16,}|[0-9A-F]{16,}", text):
        alphabets = [low if text == text.lower() else low.upper()] * len(text)
    else:
        classes = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        alphabets = [next((c for c in classes if x in c), x) for x in text]
    value, size = 0, 1
    for letter, alphabet in zip(text, alphabets, strict=True):
        value, size = value * len(alphabet) + alphabet.index(letter), size * len(alphabet)
    value, out = permuted(value, size, key) if size > 1 else 0, []
    for alphabet in reversed(alphabets):
        value, place = divmod(value, len(alphabet))
        out.append(alphabet[place])
    return "".join(reversed(out))


def looks_random(value: str, least: float, numbers: int) -> bool:
    """Whether letters and digits follow each other as in a drawn secret, not as in words.

    Counts how often a capital follows a small letter, or a digit and a letter stand side
    by side. In words, names of code and paths with numbers both are rare, and so are more
    than one number in a name: at least `numbers` are asked for.
    """
    plain = re.sub("[^A-Za-z0-9]", "", value)
    if plain.isdigit() or len(re.findall("[0-9]+", plain)) < numbers:
        return False
    if re.fullmatch("[0-9a-f]{32,}|[0-9A-F]{32,}", value):
        return True
    return len(re.findall("(?=[a-z][A-Z]|[0-9][A-Za-z]|[A-Za-z][0-9])", plain)) >= least * (len(plain) - 1)


def secret_pseudonym(value: str, least: float, numbers: int, key: bytes) -> str:
    """Another secret of the same form and issuer; the value itself if it is none."""
    issuer = re.match(ISSUED, value)
    start = issuer.end() if issuer and re.search("[0-9]", value) else 0
    if not start and not looks_random(value, least, numbers):
        return value
    return value[:start] + permuted_letters(value[start:], key + value[:start].encode())


#: Numbers ever given out have no area 000, 666 or above 899, no group 00 and no serial 0000.
AREAS, GROUPS, SERIALS = [*range(1, 666), *range(667, 900)], 99, 9999


def social_pseudonym(digits: str, key: bytes) -> str | None:
    """Another number that may have been given out, or None if this one can't have been."""
    area, group, serial = int(digits[:3]), int(digits[3:5]), int(digits[5:])
    if area not in AREAS or not group or not serial:
        return None
    number = (AREAS.index(area) * GROUPS + group - 1) * SERIALS + serial - 1
    rest, serial = divmod(permuted(number, len(AREAS) * GROUPS * SERIALS, key), SERIALS)
    area, group = divmod(rest, GROUPS)
    return f"{AREAS[area]:03d}{group + 1:02d}{serial + 1:04d}"


def check_digit(digits: str) -> int:
    """The digit that makes a card number valid when it follows `digits`."""
    doubled = (int(d) * (2 if at % 2 == 0 else 1) for at, d in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def remainder_97(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _in_place(text: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


@lru_cache(maxsize=1)
def late_days() -> list[int]:
    """The days after the twelfth of their month, which no other order of day and month allows."""
    return [n for n in range(FIRST_DAY, LAST_DAY + 1) if date.fromordinal(n).day > 12]


def month_first(value: str, year: int, month: int, day: int, key: bytes) -> str:
    """The pseudonym of a date that is valid only with the month first, which is such a date
    too: so it never equals that of a date with the day first."""
    days = late_days()
    try:
        number = date(year, month, day).toordinal()
    except ValueError:
        return value
    if not FIRST_DAY <= number <= LAST_DAY:
        return value
    place = bisect_left(days, number)
    return date.fromordinal(days[permuted(place, len(days), key + b"month first")]).strftime("%m/%d/%Y")


def pseudonym(kind: str, value: str, key: bytes) -> str:
    """The pseudonym of a value found as `kind`; the value itself if it fails the checks."""
    abroad, kind = kind == "phone", {"long_card": "card", "domestic_phone": "phone"}.get(kind, kind)
    if kind == "named_secret":
        secret = re.search("[A-Za-z0-9+/_-]+$", value)[0]
        return value[: -len(secret)] + secret_pseudonym(secret, 0.15, 1, key + b"secret")
    key += kind.encode()
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        name, _, host = value.partition("@")
        own, _, top = host.rpartition(".")
        return f"{permuted_letters(name, key)}@{permuted_letters(own, key)}.{top}"
    if kind == "secret":
        return secret_pseudonym(value, 0.25, 2, key)
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return value
        # within the addresses written with as many digits, so that texts keep their length
        widths = [len(p) for p in value.split(".")]
        first, count = {1: 0, 2: 10, 3: 100}, {1: 10, 2: 90, 3: 156}
        if any(part < first[w] for part, w in zip(parts, widths, strict=True)):
            return value
        number, size = 0, 1
        for part, w in zip(parts, widths, strict=True):
            number, size = number * count[w] + part - first[w], size * count[w]
        number, out = permuted(number, size, key + bytes(widths)), []
        for w in reversed(widths):
            number, place = divmod(number, count[w])
            out.append(str(place + first[w]))
        return ".".join(reversed(out))
    if kind == "date":
        iso = value[4] == "-"
        year, month, day = (int(x) for x in (value.split("-") if iso else reversed(re.split("[./]", value))))
        if value[2] == "/" and month > 12 >= day:
            return month_first(value, year, day, month, key)
        try:
            number = date(year, month, day).toordinal()
        except ValueError:
            return value
        if not FIRST_DAY <= number <= LAST_DAY:
            return value
        moved = date.fromordinal(FIRST_DAY + permuted(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key))
        return moved.isoformat() if iso else moved.strftime(f"%d{value[2]}%m{value[2]}%Y")
    if kind == "account":
        plain = value.replace(" ", "")
        if remainder_97(plain) != 1:
            return value
        body = permuted_letters(plain[4:], key)
        body = plain[:2] + f"{98 - remainder_97(plain[:2] + '00' + body):02d}" + body
        rest = iter(body)
        return "".join(c if c == " " else next(rest) for c in value)
    if kind == "phone":
        own = len(re.sub("[^0-9]", "", value[COUNTRY.match(value).end() :])) if abroad else 10
        return _in_place(value, digits[:-own] + permuted_digits(digits[-own:], key))
    if kind == "card":
        if int(digits[-1]) != check_digit(digits[:-1]):
            return value
        body = permuted_digits(digits[:-1], key)
        return _in_place(value, body + str(check_digit(body)))
    return _in_place(value, social_pseudonym(digits, key) or digits)


def with_pseudonyms(text: str, made: Callable[[str, str], str]) -> str:
    """`text` with every value found in it replaced by `made(kind, value)`.

    Where a value fails the checks of its kind, the other kinds are tried at its place, and
    then the places inside it: a number beside a card must not hide the card.
    """
    out, done, at = [], 0, 0
    while found := FOUND.search(text, at):
        at = found.start() + 1
        for kind, pattern in EACH.items():
            value = pattern.match(text, found.start())
            if value and (new := made(kind, value[0])) != value[0]:
                out += [text[done : value.start()], new]
                done = at = value.end()
                break
    return "".join(out) + text[done:] if out else text


def pseudonymized(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` with personal data in the column `text` replaced, and all else unchanged.

    A pseudonym depends only on `key`, the kind and the value. Texts keep their length in
    characters. Null and empty texts stay so; repeated rows stay equal.
    """
    text_session(docs.sparkSession)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        known = lru_cache(maxsize=100_000)(lambda kind, value: pseudonym(kind, value, key))
        return texts.map(lambda t: with_pseudonyms(t, known) if t and HINT.search(t) else t)

    return docs.withColumn("text", replaced("text"))
