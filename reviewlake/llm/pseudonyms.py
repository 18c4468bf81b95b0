"""Replace private values by pseudonyms of the same format.

E-mail addresses, phone, card, account and social security numbers, IP addresses, dates and access
keys are found, validated (check digits, calendar, octets) and put through a
keyed permutation of all values of their format.  So a card number stays a valid
card number, a date a date, equal values stay equal in every document, and
different ones differ.  Whoever has the key can reverse it; nobody else can.

The permutation is a Feistel network over the least even number of bits that
holds the format's values, walked until it lands inside the format.

Spaces and marks inside numbers, and the order of a date, don't matter: a number is the same however it is written.
The exception are dates with a day above 12 in front, which are linked only among themselves.
IPv6 addresses come back in their shortest form.

A null text stays null.  What fails validation is left alone.  So is a plain word after
``secret:`` and the like: a secret is in quotes, follows ``=`` or has a digit.
"""

import calendar
import datetime
import hashlib
import ipaddress
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # to 2099-12-31
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
EMAIL = r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\w/-])"
IP6 = r"(?<![\w:.])(?=[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:]{0,34}:)[0-9A-Fa-f:]{6,39}(?![\w:])"
#: Country codes: one digit, two digits, and three for all others.
COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
ACCESS_KEY = r"(?<!\w)A[KS]IA[A-Z0-9]{16}(?!\w)"
HEX = r"(?<!\w)(?=[0-9A-Fa-f]{0,39}[0-9])(?=[0-9]{0,39}[A-Fa-f])[0-9A-Fa-f]{40}(?!\w)"
#: A secret follows its key word.  Values with a format of their own keep it there too, so they stay equal everywhere.
VALUES = re.compile(
    rf"(?P<email>{EMAIL})|(?P<ip>{IP})|(?P<date>{DATE})"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w))"
    r"|(?P<card>(?<![\w-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?![\w-]))"
    r"|(?P<local>(?<![\w-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\w-]))"
    r"|(?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    rf"|(?P<ip6>{IP6})"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    rf"|(?P<key>{ACCESS_KEY})"
    r"|(?P<lead>[PSTpst](?i:(?<=p)assword|(?<=s)ecret|(?<=t)oken)[\"']?[ \t]{0,8}(?::?=>?|:)[ \t]{0,8}[\"']?)"
    rf"(?!{EMAIL}|{IP}|{DATE}|{ACCESS_KEY}|{HEX})"
    r"(?P<secret>(?<=[\"'])[^\s\"']{6,128}(?=[\"'])|[A-Za-z0-9]{6,128}(?!\w))"
    rf"|(?P<hex>{HEX})"
)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` reverses it."""
    half = max((max(size - 1, 1).bit_length() + 1) // 2, 1)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            seed = b"%d %d %s " % (turn, size, kind.encode()) + (left if back else right).to_bytes(width, "big")
            mixed = int.from_bytes(hashlib.shake_256(len(key).to_bytes(4, "big") + key + seed).digest(width), "big") & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def _characters(text: str, key: bytes, kind: str, back: bool, alphabets=(DIGITS, LOWER, UPPER)) -> str:
    """Permute letters and digits within their classes; other characters stay."""
    classes = [next((a for a in alphabets if c in a), None) for c in text]
    value, size = 0, 1
    for c, a in zip(text, classes):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value, out = permute(value, size, key, kind, back), []
    for c, a in zip(reversed(text), reversed(classes)):
        if a:
            value, place = divmod(value, len(a))
            c = a[place]
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """Check digit of a card number without it."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _filled(pattern: str, digits: str) -> str:
    """``pattern`` with its letters and digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


@lru_cache(1 << 16)
def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str:
    """The pseudonym of a value, or the value itself if it is not valid for its kind."""
    if kind == "email":
        name, ending = value.rsplit(".", 1)
        return _characters(name, key, kind, back) + "." + ending
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255 or any(x != str(int(x)) for x in value.split(".")):
            return value
        number = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, kind, back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "ip6":
        try:
            number = int(ipaddress.IPv6Address(value))
        except ValueError:  # a time, for example
            return value
        return str(ipaddress.IPv6Address(permute(number, 1 << 128, key, kind, back)))
    if kind == "date":
        parts = list(map(int, re.split("[-/]", value)))
        day_first = "/" in value and parts[0] > 12
        year, month, day = parts if "-" in value else (parts[2], parts[day_first], parts[not day_first])
        if not (1900 <= year < 2100 and 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]):
            return value
        at = datetime.date(year, month, day)
        while True:  # a date that shows its order goes to another one that does
            at = datetime.date.fromordinal(FIRST_DAY + permute(at.toordinal() - FIRST_DAY, DAYS, key, kind, back))
            if not day_first or at.day > 12:
                return at.isoformat() if "-" in value else at.strftime("%d/%m/%Y" if day_first else "%m/%d/%Y")
    if kind == "phone":
        country = COUNTRY.match(re.sub(r"[ .()-]", "", value))[0]
        return _filled("+" + value[1:], country[1:] + _characters(re.sub(r"\D", "", value)[len(country) - 1:], key, kind, back))
    if kind == "local":
        return _filled(value, _characters(re.sub(r"\D", "", value), key, kind, back))
    if kind == "social":
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return value
        # Areas 1 to 899 without 666, groups 1 to 99, serials 1 to 9999.
        number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        number, serial = divmod(permute(number, 898 * 99 * 9999, key, kind, back), 9999)
        area, group = divmod(number, 99)
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        if luhn(digits[:-1]) != int(digits[-1]):
            return value
        # Cards written as 4, 6 and 5 digits are known by their first two, which they keep; others never get them.
        grouped, body = lambda d: len(d) == 14 and d[:2] in ("34", "37"), digits[:-1]
        if grouped(body):
            body = body[:2] + _characters(body[2:], key, kind, back)
        else:
            body = _characters(body, key, kind, back)
            while grouped(body):
                body = _characters(body, key, kind, back)
        return _filled(value, body + str(luhn(body)))
    if kind == "iban":
        plain = value.replace(" ", "")
        if _iban_check(plain[:2], plain[4:]) != int(plain[2:4]):
            return value
        account = _characters(plain[4:], key, kind, back)
        return _filled(value, f"{plain[:2]}{_iban_check(plain[:2], account):02}{account}")
    if kind == "key":
        return value[:4] + _characters(value[4:], key, kind, back, (DIGITS + UPPER,))
    if kind == "hex":
        if value not in (value.lower(), value.upper()):
            return _characters(value, key, kind, back, (DIGITS, "abcdef", "ABCDEF"))
        made = _characters(value.lower(), key, kind, back, (DIGITS + "abcdef",))
        return made.upper() if value == value.upper() else made
    return _characters(value, key, kind, back)


def pseudonymise(text: Column, key: bytes, back: bool = False) -> Column:
    """``text`` with its private values replaced; ``back`` restores them."""
    def replaced(match: re.Match) -> str:
        lead = match["lead"] or ""
        if match["secret"] and lead[-1] not in "\"'" and "=" not in lead and not any(map(str.isdigit, match["secret"])):
            return match[0]
        return lead + pseudonym(match.lastgroup, match[0][len(lead):], key, back)

    @F.pandas_udf("string")
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: VALUES.sub(replaced, t), na_action="ignore")

    return each(text)
