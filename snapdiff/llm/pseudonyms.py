"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Each kind of value is a set of numbers: the valid card numbers of one length,
the days of two centuries, the addresses of one pattern. A Feistel network
keyed with a secret permutes that set, so a pseudonym is valid in the same
format, different values never meet, and equal values stay linked across
documents however they are written.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"

#: What the name of an e-mail address consists of: digits, "_.+-" and Latin,
#: Greek and Cyrillic letters with their marks. Scripts written without spaces
#: are left out, as the sentence before an address would count to its name.
NAME_SIGNS = f"{DIGITS}_.+-" + "".join(
    c for c in map(chr, [*range(0x530), *range(0x1E00, 0x1F00)]) if c.isalpha() or "\u0300" <= c < "\u0370"
)
DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
DIGIT_RUN = re.compile(r"\d+", re.ASCII)
#: What stays of an international phone number.
COUNTRY_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)(?: ?\(0\))?"
#: Between two digits of a phone number; a date after a space is no part of it.
BETWEEN = r"(?:\) ?| ?\(|[./-]| (?!\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}))?"
#: What may start at the first of some digits, in the order tried. Next to other
#: numbers, a card's digits must be grouped as on cards; alone, in any way.
NUMBERS = [(kind, re.compile(pattern, re.ASCII)) for kind, pattern in (
    ("ip", r"(?<![vV])(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"),
    ("iso_date", r"\d{4}-\d{2}-\d{2}(?!\d)"),
    ("day_date", r"\d{1,2}\.\d{1,2}\.\d{4}(?!\d)"),
    ("slash_date", r"\d{1,2}/\d{1,2}/\d{4}(?!\d)"),
    ("ssn", r"\d{3}-\d{2}-\d{4}(?!\d)"),
    ("phone", rf"(?<=\+)(?:1(?:{BETWEEN}\d){{10}}|(?!1){COUNTRY_CODE}(?:{BETWEEN}\d){{6,12}})(?!\d)"),
    ("card", r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"),
    ("card", r"\d{4}([ -])\d{6}\1\d{4,5}(?!\d)"),
    ("card", r"\d{13,19}(?!\d)"),
    ("card", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{1,3}(?!\d)"),
    ("card", r"\d{4}([ -])\d{4}\1\d{4}\1\d{1,3}(?!\d)"),
    ("card", r"(?<![A-Za-z])(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"),
    ("local_phone", r"(?:(?<=\()\d{3}\) ?[.-]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[ .-]|\d{3}-\d{3}|(?<![A-Za-z])\d{6}[ .-])\d{4}(?!\d)"),
)]
#: Account numbers of each country that has them, by their length there.
IBANS = {x[:2]: re.compile(rf"(?<![A-Za-z0-9]){x[:2]}\d\d(?: ?[A-Z0-9]){{{int(x[2:]) - 4}}}(?![A-Za-z0-9])", re.ASCII) for x in (
    "AD24 AE23 AL28 AO25 AT20 AZ28 BA20 BE16 BF28 BG22 BH22 BI27 BJ28 BR29 BY28 CF27 CG27 CH21 CI28 CM27 CR22 CV25 "
    "CY28 CZ24 DE22 DJ27 DK18 DO28 DZ26 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GA27 GB22 GE22 GI23 GL18 GQ27 GR27 GT28 "
    "GW25 HN28 HR21 HU28 IE22 IL23 IQ23 IR26 IS26 IT27 JO30 KM27 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MA28 "
    "MC27 MD24 ME22 MG27 MK19 ML28 MN20 MR27 MT31 MU30 MZ25 NE28 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 "
    "RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SN28 SO23 ST25 SV28 TD27 TG28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
).split()}


def numbers_at(text: str, at: int) -> Iterator[tuple[str, int, int]]:
    """The values that the digits from ``at`` on may belong to, likeliest first: kind, start and end."""
    country = IBANS.get(text[max(0, at - 2):at])
    if country and (found := country.match(text, at - 2)):
        yield "iban", *found.span()
    for kind, pattern in NUMBERS:
        if found := pattern.match(text, at):
            yield kind, *found.span()


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def once(self, kind: str, value: int, size: int) -> int:
        """A permutation of the numbers below ``a * b``, the least such product of near-equal sides over ``size``."""
        a = isqrt(max(size - 1, 0)) + 1
        b = -(-size // a)
        left, right = divmod(value, b)
        for number in range(0, ROUNDS, 2):
            left = (left + self.hashed(kind, size, number, right)) % a
            right = (right + self.hashed(kind, size, number + 1, left)) % b
        return left * b + right

    def hashed(self, kind: str, size: int, number: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind} {size} {number} {half}".encode(), key=self.key, digest_size=24).digest())

    def __call__(self, kind: str, value: int, size: int, allowed: Callable[[int], bool] = lambda x: True) -> int:
        """Where ``value`` goes among the allowed numbers below ``size``; ``value`` must be one of them."""
        value = self.once(kind, value, size)
        while value >= size or not allowed(value):
            value = self.once(kind, value, size)
        return value


def check_digit(digits: str) -> str:
    """The last digit of a payment card number, given the others."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(x // 10 + x % 10 for x in doubled) % 10)


def iban_check(text: str) -> int:
    """An account number's remainder modulo 97; valid ones have 1."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


@lru_cache(maxsize=1024)
def alphabet(sign: str) -> str:
    """What may stand in for a digit or letter: outside ASCII, the small letters among the 128 signs around it."""
    for signs in (DIGITS, LETTERS, LETTERS.upper()):
        if sign in signs:
            return signs
    first = ord(sign) // 128 * 128
    return "".join(c for c in map(chr, range(first, first + 128)) if c.isalpha() and c == c.lower() == normalize("NFC", c))


def capital(letter: str) -> str:
    """The capital of a small letter, or the letter itself where it has none of its own."""
    found = letter.upper()
    return found if found.lower() == letter and len(found) == 1 else letter


def spread(pattern: str, symbols: str) -> str:
    """``pattern`` with its letters and digits replaced in order by ``symbols``."""
    following = iter(symbols)
    return "".join(next(following) if c.isalnum() else c for c in pattern)


class Pseudonyms:
    """The pseudonym of each kind of value, or None where a match isn't a valid value of its kind."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)

    def symbols(self, kind: str, text: str) -> str:
        """Permute the texts of the same pattern of digits, capitals, small letters and letters outside ASCII."""
        bases = [alphabet(c) for c in text]
        value, size = 0, 1
        for c, base in zip(text, bases):
            value, size = value * len(base) + base.index(c), size * len(base)
        value, out = self.permute(f"{kind} {''.join(b[0] for b in bases)}", value, size), []
        for base in reversed(bases):
            value, at = divmod(value, len(base))
            out.append(base[at])
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        """Names are permuted in small letters, so that they stay linked however they are capitalised."""
        name, domain = text.split("@")
        name = normalize("NFC", name)
        new = iter(self.symbols("email", "".join(c.lower()[0] for c in name if c.isalnum())))
        return "".join((capital(next(new)) if c.isupper() else next(new)) if c.isalnum() else c for c in name) + "@" + domain

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if iban_check(plain) != 1:
            return None
        own = self.symbols(f"iban {plain[:2]}", plain[4:])
        return spread(text, f"{plain[:2]}{98 - iban_check(f'{plain[:2]}00{own}'):02d}{own}")

    def ip(self, text: str) -> str | None:
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, self.permute("ip", int.from_bytes(bytes(octets)), 1 << 32).to_bytes(4)))

    def day(self, year: int, month: int, day: int, allowed: Callable[[date], bool] = lambda x: True) -> date | None:
        try:
            at = date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            return None
        size = LAST_DAY - FIRST_DAY + 1
        if not 0 <= at < size:
            return None
        return date.fromordinal(FIRST_DAY + self.permute("date", at, size, lambda x: allowed(date.fromordinal(FIRST_DAY + x))))

    def iso_date(self, text: str) -> str | None:
        found = self.day(*map(int, text.split("-")))
        return found and found.isoformat()

    def day_date(self, text: str) -> str | None:
        day, month, year = map(int, text.split("."))
        found = self.day(year, month, day)
        return found and f"{found.day:02d}.{found.month:02d}.{found.year}"

    def slash_date(self, text: str) -> str | None:
        """Read month first, or day first where only that is a date; each reading keeps to itself."""
        a, b, year = map(int, text.split("/"))
        if a <= 12:
            found = self.day(year, a, b)
            return found and f"{found.month:02d}/{found.day:02d}/{found.year}"
        found = self.day(year, b, a, lambda x: x.day > 12)
        return found and f"{found.day:02d}/{found.month:02d}/{found.year}"

    def ssn(self, text: str) -> str | None:
        def allowed(x: int) -> bool:
            area, group, serial = x // 1_000_000, x // 10_000 % 100, x % 10_000
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0

        value = int(text.replace("-", ""))
        return spread(text, f"{self.permute('ssn', value, 10**9, allowed):09d}") if allowed(value) else None

    def card(self, text: str) -> str | None:
        digits = "".join(filter(str.isdigit, text))
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        own = self.symbols("card", digits[:-1])
        return spread(text, own + check_digit(own))

    def phone(self, text: str) -> str:
        """An international number without its plus sign; the country code stays."""
        code = re.match(COUNTRY_CODE, text).end()
        return text[:code] + self.local_phone(text[code:])

    def local_phone(self, text: str) -> str:
        return spread(text, self.symbols("phone", "".join(filter(str.isdigit, text))))

    def numbers(self, text: str) -> tuple[str, int]:
        """``text`` with all but e-mail names replaced, and how many values were.

        Where no candidate at some digits is valid, the next digits are tried,
        so a value is found whatever numbers stand beside it.
        """
        out, end, count = [], 0, 0
        for run in DIGIT_RUN.finditer(text):
            if run.start() < end:
                continue
            for kind, start, stop in numbers_at(text, run.start()):
                if (new := getattr(self, kind)(text[start:stop])) is not None:
                    out += [text[end:start], new]
                    end, count = stop, count + 1
                    break
        return "".join([*out, text[end:]]), count

    def text(self, text: str) -> tuple[str, int]:
        out, end, low, count, at = [], 0, 0, 0, text.find("@")
        while at >= 0:
            start, domain = low + len(text[low:at].rstrip(NAME_SIGNS)), DOMAIN.match(text, at)
            low = at + 1
            if domain and text[start:at].strip("_.+-"):
                before, found = self.numbers(text[end:start])
                out += [before, self.email(text[start:domain.end()])]
                end = low = domain.end()
                count += found + 1
            at = text.find("@", low)
        rest, found = self.numbers(text[end:])
        return "".join([*out, rest]), count + found


@lru_cache(maxsize=8)
def pseudonyms(key: bytes) -> Pseudonyms:
    return Pseudonyms(key)


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` (doc_id, text) with personal data replaced: doc_id, text and n_replaced.

    Replaced are e-mail names, IBANs, IPv4 addresses, dates, US social security
    numbers, payment cards and phone numbers, each only where its check digits
    or ranges hold. Phone numbers are international ones with a plus sign, or
    ten digits written in groups; ten bare digits could be any number. The same
    ``secret`` gives the same pseudonyms. A null text stays null with nothing
    replaced; repeated rows come back as they are, and long texts are read whole.
    """
    key = hmac.digest(b"pseudonyms", secret.encode(), "sha256")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = pseudonyms(key).text
        for batch in batches:
            done = [(None, 0) if x is None else replace(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                ["doc_id", "text", "n_replaced"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text string, n_replaced long")
