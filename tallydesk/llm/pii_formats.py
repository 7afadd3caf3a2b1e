"""PII format definitions: how each is matched, validated, parsed into fields and rendered."""

from __future__ import annotations

import re
import unicodedata
from abc import ABC, abstractmethod
from calendar import monthrange
from dataclasses import KW_ONLY, dataclass
from datetime import date
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.llm.feistel import field
from tallydesk.llm.frames import nested_literal, let

MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Tiers are scanned in order, each over the text that earlier tiers left unmatched. A check digit
# is strong evidence, so a card number takes precedence over an overlapping phone number. Values
# in the first tier may have any length and are not validated.
UNVALIDATED, CHECKED, CHECKED_UNUSUAL, ORDINARY = range(4)


def interleave(gaps: Column, items: Column) -> Column:
    """Concatenate alternating elements of ``gaps`` and ``items``, starting with a gap."""
    return F.array_join(
        F.zip_with(gaps, items, lambda gap, item: F.concat_ws("", gap, item)), ""
    )


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


@dataclass(frozen=True)
class PiiFormat(ABC):
    """Base class for PII formats. Replacing the fields of a valid value keeps it valid."""

    kind: str
    pattern: str
    _: KW_ONLY
    tier: int = ORDINARY

    def is_valid(self, value: Column) -> Column:
        """Return whether a string that matches the pattern is a valid value of this format."""
        return F.lit(True)

    @abstractmethod
    def fields(self, value: Column) -> Column:
        """Extract the identifying parts of a valid value as numeric fields."""

    @abstractmethod
    def written(self, value: Column, numbers: Column) -> Column:
        """Render ``value`` with its fields replaced by ``numbers``."""


@dataclass(frozen=True)
class CharacterFormat(PiiFormat):
    """A format with one field per character matching ``secret``. Preserves character type and case."""

    secret: str

    LETTERS = 26

    @staticmethod
    def _first_of_alphabet(character: Column) -> Column:
        return F.ascii(
            F.when(character >= "a", "a").when(character >= "A", "A").otherwise("0")
        )

    def fields(self, value: Column) -> Column:
        return F.transform(
            _extract_all(value, self.secret),
            lambda character: field(
                F.ascii(character) - self._first_of_alphabet(character),
                F.when(character >= "A", self.LETTERS).otherwise(10),
            ),
        )

    def written(self, value: Column, numbers: Column) -> Column:
        characters = F.zip_with(
            _extract_all(value, self.secret),
            numbers,
            lambda character, number: F.char(
                self._first_of_alphabet(character) + number
            ),
        )
        return interleave(F.split(value, self.secret), characters)


@cache
def alphabets() -> list[tuple[int, int]]:
    """Return (first code point, size) for each range of digits or upper, lower or uncased letters.

    The Unicode version is pinned so that pseudonyms are stable across Python versions.
    """
    runs = groupby(
        range(0x10000),
        lambda code_point: unicodedata.ucd_3_2_0.category(chr(code_point)),
    )
    ranges = (
        list(run) for category, run in runs if category in ("Nd", "Lu", "Ll", "Lo")
    )
    return [(run[0], len(run)) for run in ranges if len(run) > 1]


@dataclass(frozen=True)
class OpaqueFormat(PiiFormat):
    """A value of any length and script whose prefix (``head``) and suffix (``tail``) are preserved.

    Every letter and digit in between is a field, and is replaced within its own alphabet.
    """

    head: str = ""
    tail: str = ""

    SECRET = r"[\p{L}\p{Nd}]"

    def _part(self, value: Column, group: int) -> Column:
        return F.regexp_extract(value, rf"(?s)^({self.head})(.*)({self.tail})\z", group)

    def fields(self, value: Column) -> Column:
        ranges = nested_literal(alphabets(), "array<array<int>>")

        def encode_code_point(code_point: Column) -> Column:
            def to_field(alphabet: Column) -> Column:
                return field(code_point - alphabet[0], alphabet[1])

            ascii_range = ranges[
                F.when(code_point >= ord("a"), 2)
                .when(code_point >= ord("A"), 1)
                .otherwise(0)
            ]
            matches = F.filter(
                ranges,
                lambda run: (run[0] <= code_point) & (code_point < run[0] + run[1]),
            )
            singleton = F.array(code_point, F.lit(1))
            return let(
                F.coalesce(
                    F.when(code_point < 0x80, ascii_range), F.get(matches, 0), singleton
                ),
                to_field,
            )

        code_points = F.transform(
            _extract_all(self._part(value, 2), self.SECRET), lambda char: F.ascii(char)
        )
        return F.transform(code_points, encode_code_point)

    def written(self, value: Column, numbers: Column) -> Column:
        def shift_char(char: Column, offset: Column) -> Column:
            return F.decode(
                F.unhex(F.lpad(F.hex(F.ascii(char) + offset), 8, "0")), "UTF-32"
            )

        head, middle, tail = (self._part(value, group) for group in (1, 2, 3))
        offsets = F.zip_with(
            numbers, self.fields(value), lambda new, old: new - old["number"]
        )
        characters = F.zip_with(_extract_all(middle, self.SECRET), offsets, shift_char)
        return F.concat(
            head, interleave(F.split(middle, self.SECRET), characters), tail
        )


class InternationalPhone(CharacterFormat):
    """A phone number with a country code and 8 to 15 digits in total."""

    def is_valid(self, value: Column) -> Column:
        return F.size(_extract_all(value, r"\d")).between(8, 15)


class HexadecimalAddress(CharacterFormat):
    """An IPv6 or MAC address with three to eight groups and at least one decimal digit."""

    LETTERS = 6

    def is_valid(self, value: Column) -> Column:
        return F.size(_extract_all(value, r"\w+")).between(3, 8) & value.rlike(r"\d")


class PaymentCard(CharacterFormat):
    """A payment card number, which ends in a Luhn check digit."""

    @staticmethod
    def _luhn(value: Column) -> Column:
        terms = F.transform(
            F.reverse(_extract_all(value, r"\d").cast("array<int>")),
            lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
                2 * digit % 9
            ),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10

    def is_valid(self, value: Column) -> Column:
        return self._luhn(value) == 0

    def written(self, value: Column, numbers: Column) -> Column:
        payload = F.regexp_replace(super().written(value, numbers), r"\d$", "")
        return F.concat(
            payload,
            F.pmod(-self._luhn(F.concat(payload, F.lit("0"))), 10).cast("string"),
        )


class Iban(CharacterFormat):
    """An international bank account number, with two mod-97 check digits after the country code."""

    @staticmethod
    def _remainder(value: Column) -> Column:
        rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
        return F.aggregate(
            F.transform(
                _extract_all(rotated, r"\w"),
                lambda char: F.conv(char, 36, 10).cast("int"),
            ),
            F.lit(0),
            lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number)
            % 97,
        )

    def is_valid(self, value: Column) -> Column:
        return F.substring(value, 3, 2).between("02", "98") & (
            self._remainder(value) == 1
        )

    def written(self, value: Column, numbers: Column) -> Column:
        zeroed_iban = F.overlay(super().written(value, numbers), F.lit("00"), 3)
        return F.overlay(
            zeroed_iban, F.format_string("%02d", 98 - self._remainder(zeroed_iban)), 3
        )


class SocialSecurityNumber(PiiFormat):
    """A US SSN with a nonzero area, group and serial. Areas 666 and 900 to 999 are invalid."""

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(000|666|9)|-00-|-0000")

    def fields(self, value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[part].cast("int") for part in range(3)
        )
        area_rank = area - 1 - (area > 666).cast("int")
        return F.array(
            field(area_rank, 898), field(serial - 1, 9999), field(group - 1, 99)
        )

    def written(self, value: Column, numbers: Column) -> Column:
        area = numbers[0] + 1 + (numbers[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, numbers[2] + 1, numbers[1] + 1)


class Ipv4(PiiFormat):
    """An IPv4 address. The number of digits in each octet is preserved."""

    @staticmethod
    def _range(octet: Column) -> tuple[Column, Column]:
        range_idx = F.length(octet.cast("int").cast("string")) - 1
        return F.lit([0, 10, 100])[range_idx], F.lit([10, 90, 156])[range_idx]

    def is_valid(self, value: Column) -> Column:
        return F.forall(
            _extract_all(value, r"\d+"), lambda octet: octet.cast("int") <= 255
        )

    def fields(self, value: Column) -> Column:
        def parse_octet(octet: Column) -> Column:
            lower_bound, size = self._range(octet)
            return field(octet.cast("int") - lower_bound, size)

        return F.transform(_extract_all(value, r"\d+"), parse_octet)

    def written(self, value: Column, numbers: Column) -> Column:
        def format_octet(octet: Column, number: Column) -> Column:
            return F.lpad(
                (self._range(octet)[0] + number).cast("string"), F.length(octet), "0"
            )

        return F.array_join(
            F.zip_with(_extract_all(value, r"\d+"), numbers, format_octet), "."
        )


@dataclass(frozen=True)
class Date(PiiFormat):
    """A date from 1900-01-01 to 2100-01-01. It gets the same pseudonym in every ``layout``."""

    layout: str

    FIRST_DAY = date(1900, 1, 1)
    # The product of the radices is the number of days in the range.
    RADICES = (150, 487)

    def _day_number(self, value: Column) -> Column:
        order = sorted("yMd", key=self.layout.index)
        year, month, day = (
            _extract_all(value, r"\w+")[order.index(part)] for part in "yMd"
        )
        if "MMM" in self.layout:
            abbreviations = ",".join(name[:3] for name in MONTHS)
            month = F.find_in_set(F.substring(month, 1, 3), F.lit(abbreviations))
        parsed = F.concat_ws("-", year, month, day).try_cast("date")
        return F.datediff(parsed, F.lit(self.FIRST_DAY))

    def is_valid(self, value: Column) -> Column:
        high_radix, low_radix = self.RADICES
        return self._day_number(value).between(0, high_radix * low_radix - 1)

    def fields(self, value: Column) -> Column:
        (high_radix, low_radix), day_offset = self.RADICES, self._day_number(value)
        return F.array(
            field(F.floor(day_offset / low_radix), high_radix),
            field(day_offset % low_radix, low_radix),
        )

    def written(self, value: Column, numbers: Column) -> Column:
        day_offset = (numbers[0] * self.RADICES[1] + numbers[1]).cast("int")
        return F.date_format(F.date_add(F.lit(self.FIRST_DAY), day_offset), self.layout)


@dataclass(frozen=True)
class LayoutRestrictedDate(PiiFormat):
    """A date from 1900 to 2099 in a layout identifiable only on some days, such as 25/12/1990.

    These days are permuted among themselves so that a pseudonym is not parsed as another layout.
    A leap day maps to the leap day of one of the 49 leap years in the range.
    """

    before_year: str

    @property
    def _days(self) -> list[str]:
        days = (
            self.before_year.format(month=month, day=day)
            for month in range(1, 13)
            for day in range(1, monthrange(1900, month)[1] + 1)
        )
        return [day for day in days if re.fullmatch(self.pattern, f"{day}1900")]

    @property
    def _leap_day(self) -> str:
        return self.before_year.format(month=2, day=29)

    def _year_and_day(self, value: Column) -> tuple[Column, Column]:
        day_position = F.find_in_set(
            F.left(value, F.length(value) - 4), F.lit(",".join(self._days))
        )
        return F.substring(value, -4, 4).cast("int") - 1900, day_position - 1

    def is_valid(self, value: Column) -> Column:
        year_offset, day_idx = self._year_and_day(value)
        is_leap_day = (
            value.startswith(self._leap_day)
            & (year_offset > 0)
            & (year_offset % 4 == 0)
        )
        return year_offset.between(0, 199) & ((day_idx >= 0) | is_leap_day)

    def fields(self, value: Column) -> Column:
        year_offset, day_idx = self._year_and_day(value)
        leap_year_idx = F.floor(year_offset / 4) - 1
        return F.when(
            value.startswith(self._leap_day),
            F.array(field(F.floor(leap_year_idx / 7), 7), field(leap_year_idx % 7, 7)),
        ).otherwise(F.array(field(year_offset, 200), field(day_idx, len(self._days))))

    def written(self, value: Column, numbers: Column) -> Column:
        leap_year = 1904 + 4 * (7 * numbers[0] + numbers[1])
        day = F.split(F.lit(",".join(self._days)), ",")[numbers[1]]
        return F.when(
            value.startswith(self._leap_day),
            F.format_string(f"{self._leap_day}%d", leap_year),
        ).otherwise(F.format_string("%s%d", day, 1900 + numbers[0]))


_HEX_PATTERN = "[0-9A-Fa-f]"
_HEX_GROUP_PATTERN = f"(?::{_HEX_PATTERN}{{1,4}})"
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"
_SHORT_MONTH_PATTERN = f"(?:{'|'.join(name[:3] for name in MONTHS)})"

# The local part of an email uses either cased or uncased letters, never both, so that the match
# does not include adjacent words in scripts written without spaces.
_CASED = r"[\p{LC}\p{M}\d_.%+-]"
_UNCASED = r"[\p{Lo}\p{M}\d_.%+-]"
_EMAIL_PATTERN = (
    rf"(?:(?<!{_CASED}){_CASED}++|(?<!{_UNCASED}){_UNCASED}++(?<!\d))"
    r"@[\p{L}\p{N}][\p{L}\p{M}\p{N}.-]*\.(?:\p{LC}{2,}+|[\p{Lo}\p{M}]{2,}+)"
)
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?[=:] ?"""
)
# A secret ends at its closing quote or at whitespace. After a colon or a space, short numbers and
# plain words are excluded because they often follow these labels in prose.
_QUOTED_SECRET_PATTERN = r""""(?:[^"\\\n]++|\\.)++"|'(?:[^'\\\n]++|\\.)++'"""
_UNQUOTED_SECRET_PATTERN = (
    r"""(?:(?<==)(?!=)|(?=\S{6})(?!\p{L}++\p{P}*+(?!\S)))["']?[^\s"']++"""
)

_CARD_PATTERN = (
    r"[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
)
# Match the leading digit of the major card networks, unless it is clearly inside another number.
_COMMON_CARD_START_PATTERN = r"(?=[3-6])(?<!\d[-/.])(?<!\+[-. ()\d]{1,11})"
_DATE_START_PATTERN = (
    rf"\d++[/:]\w++[/:]|\d\d?[- ]{_SHORT_MONTH_PATTERN}[a-z]*[- ]\d{{4}}"
)

# If two patterns in a tier match at the same position, the first listed takes precedence.
# Pseudonyms preserve the top-level domain, a credential's label, the country code of an IBAN or
# phone number, a card's first digit and the first group of an IPv6 address.
FORMATS = (
    OpaqueFormat("email", _EMAIL_PATTERN, tail=r"\.[^.]*", tier=UNVALIDATED),
    OpaqueFormat(
        "credential",
        f"AKIA[0-9A-Z]{{16}}|{_SECRET_LABEL_PATTERN}(?:{_QUOTED_SECRET_PATTERN}|{_UNQUOTED_SECRET_PATTERN})",
        head=f"AKIA|{_SECRET_LABEL_PATTERN}",
        tier=UNVALIDATED,
    ),
    Iban(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){1,6} [0-9A-Z]{3}\d(?: \d{1,3})?)",
        secret=r"(?<=.{4})\w",
        tier=CHECKED,
    ),
    PaymentCard(
        "card",
        f"{_COMMON_CARD_START_PATTERN}(?:{_CARD_PATTERN})",
        secret=r"(?<=.)\d(?=.)",
        tier=CHECKED,
    ),
    PaymentCard("card", _CARD_PATTERN, secret=r"(?<=.)\d(?=.)", tier=CHECKED_UNUSUAL),
    SocialSecurityNumber("ssn", r"\d{3}-\d\d-\d{4}"),
    CharacterFormat(
        "phone",
        r"\+1[-. ]?\d{10}|(?:\+1[-. ]?)?(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}",
        secret=r"(?<!\+)\d",
    ),
    InternationalPhone(
        "phone",
        r"\+[2-9]\d{0,14}(?: ?\(\d{1,4}\) ?\d{1,10})?"
        rf"(?:[-. ](?!{_DATE_START_PATTERN})\d{{1,12}}){{0,5}}",
        secret=r"(?<=\d[-. ()]{0,2}\d[-. ()]{0,2})(?!(?<=\()\d\))\d",
    ),
    Ipv4("ip", r"\d{1,3}(?:\.\d{1,3}){3}"),
    HexadecimalAddress(
        "ip",
        f"(?i:[23]{_HEX_PATTERN}{{3}}|fd{_HEX_PATTERN}{{2}}|fe80)(?:{_HEX_GROUP_PATTERN}{{7}}|{_HEX_GROUP_PATTERN}{{0,5}}:{_HEX_GROUP_PATTERN}{{1,6}})",
        secret=r"(?<=.{4})\w",
    ),
    HexadecimalAddress(
        "mac", f"{_HEX_PATTERN}{{2}}(?::{_HEX_PATTERN}{{2}}){{5}}", secret=r"\w"
    ),
    Date("date", r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    Date("date", r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    LayoutRestrictedDate("date", r"(?:1[3-9]|[23]\d)/\d\d/\d{4}", "{day}/{month:02}/"),
    LayoutRestrictedDate("date", r"(?:1[3-9]|[23]\d)/[1-9]/\d{4}", "{day}/{month}/"),
    LayoutRestrictedDate("date", r"[1-9]/0[1-9]/\d{4}", "{month}/{day:02}/"),
    LayoutRestrictedDate("date", r"0[1-9]/[1-9]/\d{4}", "{month:02}/{day}/"),
    Date("date", r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    Date("date", r"[1-9]\d?/[1-9]\d?/\d{4}", "M/d/yyyy"),
    Date("date", r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    Date("date", rf"\d\d-{_SHORT_MONTH_PATTERN}-\d{{4}}", "dd-MMM-yyyy"),
    Date("date", rf"[1-9]\d? {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    Date("date", rf"{_MONTH_PATTERN} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    Date("date", rf"[1-9]\d? {_SHORT_MONTH_PATTERN} \d{{4}}", "d MMM yyyy"),
    Date("date", rf"{_SHORT_MONTH_PATTERN} [1-9]\d?, \d{{4}}", "MMM d, yyyy"),
)
