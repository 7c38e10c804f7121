"""Format-preserving pseudonymization of personal identifiers, dates and email addresses.

A value that passes its format's validation is replaced using a keyed permutation of all valid
values in that format. Equal values therefore stay linked across documents, distinct values never
collide, and no mapping table is stored or shuffled. The replacement is reversible with the secret.

The end of a value is determined by its own prefix, such as an IBAN's country code, and never by the words
or numbers that follow it.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from datetime import date
from ipaddress import IPv6Address
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from forgelens.llm.documents import limit_arrow_batch_size
from forgelens.llm.feistel import Permutation
from forgelens.llm.number_plans import (
    CALLING_CODE,
    IBAN_LENGTHS,
    NATIONAL_DIGITS,
    USUAL_NATIONAL_DIGITS,
)

# Dates are permuted within this range; values outside it are not treated as dates.
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})

# Every supported PII value contains a match for this pattern, and none contains a line break.
_PII_PREFILTER = re.compile("[0-9@]|[Ff][CDcd][A-Fa-f]{2}:")
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DIALABLE_CODES = [code for code in range(200, 1000) if code % 100 != 11]
_RESERVED_CODES = sorted(set(range(1000)) - set(_DIALABLE_CODES))
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def _permute_digits(digits: str, permutation: Permutation, domain: str) -> str:
    return str(permutation.of_number(int(digits), 10 ** len(digits), domain)).zfill(
        len(digits)
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(found: re.Match, permutation: Permutation) -> str | None:
    """Pseudonymize a card number that passes the Luhn check, preserving the first digit (the card network)."""
    digits = _extract_digits(found[0])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(
        digits[1:-1], permutation, f"card {digits[0]}"
    )
    return _replace_digits(found[0], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(found: re.Match, permutation: Permutation) -> str | None:
    """Pseudonymize an IBAN with a valid length and check digits, preserving the country code and any letters."""
    iban = found[0].replace(" ", "")
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        not _extract_digits(account)
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    digits = _permute_digits(_extract_digits(account), permutation, f"iban {country}")
    return _replace_digits(
        found[0], _iban_check_digits(country, _replace_digits(account, digits)) + digits
    )


def _pseudonymize_north_american_phone(
    found: re.Match, permutation: Permutation
) -> str | None:
    """Pseudonymize a North American number. Dialable area and exchange codes stay dialable; reserved ones stay reserved."""
    digits = _extract_digits(found[0])
    parts = [int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])]
    alphabets = [
        _RESERVED_CODES if code in _RESERVED_CODES else _DIALABLE_CODES
        for code in parts[:2]
    ]
    permuted = permutation.of_symbols(parts, [*alphabets, range(10_000)], "phone 1")
    return _replace_digits(found[0], digits[:-10] + "{:03}{:03}{:04}".format(*permuted))


def _pseudonymize_international_phone(
    found: re.Match, permutation: Permutation
) -> str | None:
    """Pseudonymize a phone number of up to 15 digits, preserving the calling code and any leading zeros."""
    digits = _extract_digits(found[0])
    number = _extract_digits(found["national"]).lstrip("0")
    if not number or len(found["code"] + number) > 15:
        return None
    same_length_numbers = range(10 ** (len(number) - 1), 10 ** len(number))
    (permuted,) = permutation.of_symbols(
        [int(number)], [same_length_numbers], f"phone {found['code']}"
    )
    return _replace_digits(found[0], f"{digits.removesuffix(number)}{permuted}")


def _pseudonymize_ssn(found: re.Match, permutation: Permutation) -> str | None:
    """Pseudonymize an SSN whose area, group and serial numbers are in the issuable ranges."""
    parts = [int(part) for part in found[0].split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SOCIAL_SECURITY_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.of_symbols(parts, _SOCIAL_SECURITY_PARTS, "ssn")
    )


def _pseudonymize_ipv4(found: re.Match, permutation: Permutation) -> str | None:
    """Pseudonymize an IPv4 address with four valid, unpadded octets, preserving each octet's digit count."""
    raw_octets = found[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in raw_octets]
    if not all(octet in allowed for octet, allowed in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permutation.of_symbols(octets, alphabets, "ip")))


def _pseudonymize_ipv6(found: re.Match, permutation: Permutation) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group (the network type), zero groups and group widths."""
    try:
        groups = [
            int(group, 16)
            for group in IPv6Address(found[0]).exploded.split(":")[1:]
            if int(group, 16)
        ]
    except ValueError:
        return None
    if not groups:
        return None
    alphabets = [
        range(16 ** (len(f"{group:x}") - 1), 16 ** len(f"{group:x}"))
        for group in groups
    ]
    permuted = iter(permutation.of_symbols(groups, alphabets, "ipv6"))
    hex_format = "X" if found[0].isupper() else "x"
    return found[0][:4] + re.sub(
        "[^:0][^:]*", lambda _: format(next(permuted), hex_format), found[0][4:]
    )


def _pseudonymize_date(found: re.Match, permutation: Permutation) -> str | None:
    """Pseudonymize a valid calendar date. A date maps to the same replacement date in every format."""
    month_names = next(
        (names for names in (_MONTHS, _SHORT_MONTHS) if found["month"] in names), None
    )
    month = (
        month_names.index(found["month"]) + 1 if month_names else int(found["month"])
    )
    try:
        ordinal = date(int(found["year"]), month, int(found["day"])).toordinal()
    except ValueError:
        return None
    if ordinal not in DAYS:
        return None
    permuted = date.fromordinal(*permutation.of_symbols([ordinal], [DAYS], "date"))
    width = (
        1 + found["day"].startswith("0")
        if month_names
        else min(len(found["day"]), len(found["month"]))
    )
    fields = {
        "year": str(permuted.year),
        "month": (
            month_names[permuted.month - 1]
            if month_names
            else f"{permuted.month:0{width}}"
        ),
        "day": f"{permuted.day:0{width}}",
    }
    field_order = iter(sorted(fields, key=found.start))
    return re.sub(r"\w+", lambda _: fields[next(field_order)], found[0])


def _has_reversible_case(symbol: str) -> bool:
    return (
        symbol.swapcase() != symbol
        and len(symbol.swapcase()) == 1
        and symbol.swapcase().swapcase() == symbol
    )


def _get_alphabet(symbol: str) -> list[str]:
    """Return the alphanumerics of the same class as ``symbol`` in its 128-code-point block, a proxy for its script."""

    def get_char_class(char: str) -> tuple[str, bool]:
        return unicodedata.category(char), _has_reversible_case(char)

    block_start = ord(symbol) // 128 * 128
    target_class = get_char_class(symbol)
    return [
        char
        for char in filter(str.isalnum, map(chr, range(block_start, block_start + 128)))
        if get_char_class(char) == target_class
    ]


def _pseudonymize_email(found: re.Match, permutation: Permutation) -> str | None:
    """Permute the letters and digits of an email's local part within their scripts, preserving case and the domain."""
    local_part, domain = found[0].split("@")
    symbols = [
        symbol.lower() if _has_reversible_case(symbol) else symbol
        for symbol in local_part
        if symbol.isalnum()
    ]
    if not symbols:
        return None
    pairs = zip(
        symbols,
        permutation.of_symbols(
            symbols, [*map(_get_alphabet, symbols)], f"email {domain.lower()}"
        ),
    )

    def replace_char(char: str) -> str:
        symbol, permuted = next(pairs)
        return permuted if char == symbol else permuted.upper()

    return (
        "".join(replace_char(char) if char.isalnum() else char for char in local_part)
        + f"@{domain}"
    )


class PiiFormat(NamedTuple):
    """One textual format of a PII type. ``pseudonym`` returns None if a match fails validation."""

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, Permutation], str | None]


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word or a dotted number."""
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)", re.ASCII
    )


def _iban_pattern(length: int, countries: str) -> str:
    num_groups, remainder = divmod(length - 4, 4)
    last_group = f" ?[0-9A-Z]{{{remainder}}}" if remainder else ""
    return rf"(?:{'|'.join(countries.split())})\d\d(?: ?[0-9A-Z]{{4}}){{{num_groups}}}{last_group}"


def _international_phone_pattern() -> str:
    """Build a phone regex whose match ends with the digit group that reaches the country's minimum number length."""

    def build_national_pattern(min_digits: int) -> str:
        return rf"(?: ?\(0\))?+(?:(?:[ .-]| ?\(|\) ?)?\d){{{min_digits}}}\d*+"

    codes_by_length = {
        length: [rf"\+{code}" for code in codes.split()]
        for length, codes in NATIONAL_DIGITS.items()
    }
    country_patterns = [
        f"(?:{'|'.join(f'(?<={code})' for code in codes)}){build_national_pattern(length)}"
        for length, codes in codes_by_length.items()
    ]
    default_pattern = "".join(
        f"(?<!{code})" for codes in codes_by_length.values() for code in codes
    ) + build_national_pattern(USUAL_NATIONAL_DIGITS)
    return rf"\+(?P<code>(?>{CALLING_CODE}))(?P<national>{'|'.join([*country_patterns, default_pattern])})"


_IBAN = (
    r"(?=[A-Z]{2}\d\d)(?:"
    + "|".join(_iban_pattern(*entry) for entry in IBAN_LENGTHS.items())
    + ")"
)
# Global, unique local and link-local addresses.
_IPV6 = (
    r"(?i:(?:[23][0-9a-f]|f[cd]|fe(?=80))[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){1,7}+(?:::)?+)"
)
# Three digit groups separated only by spaces must have dialable area and exchange codes to match.
_NORTH_AMERICAN_PHONE = (
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
    r"|\d{3}[ .-]\d{3}[.-]\d{4}|(?:[2-9](?!11)\d\d ){2}\d{4}"
)
_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join([*_MONTHS, *_SHORT_MONTHS])})"

# Ordered by precedence: when two valid matches overlap, the earlier format is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}(?:[A-Za-z]{2,63}|[^\W\d_]{2,6}\b)"
        ),
        _pseudonymize_email,
    ),
    PiiFormat("iban", _compile_with_boundaries(_IBAN), _pseudonymize_iban),
    PiiFormat("ip", _compile_with_boundaries(_IPV6), _pseudonymize_ipv6),
    PiiFormat(
        "phone",
        _compile_with_boundaries(_international_phone_pattern()),
        _pseudonymize_international_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(_NORTH_AMERICAN_PHONE),
        _pseudonymize_north_american_phone,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiFormat(
        "date",
        re.compile(
            rf"(?<![\w.]){_YEAR}([-/]){_MONTH}\2{_DAY}(?![0-9A-SU-Za-z])", re.ASCII
        ),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([.-]){_MONTH}\2{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}([/-]){_DAY}\2{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}/{_MONTH}/{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([ -]){_MONTH_NAME}\2{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME}\.? {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _pseudonymize_card,
    ),
)


def _find_replacements(
    line: str, permutation: Permutation
) -> list[tuple[int, int, str, str]]:
    """Return (start, end, kind, pseudonym) for each valid PII match in a line, sorted by position."""
    replaced_mask = bytearray(len(line))
    replacements = []
    for kind, pattern, make_pseudonym in PII_FORMATS:
        if kind == "email" and "@" not in line:
            continue
        pos = 0
        while found := pattern.search(line, pos):
            start, end = found.span()
            pseudonym = (
                None
                if any(replaced_mask[start:end])
                else make_pseudonym(found, permutation)
            )
            if pseudonym:
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, end, kind, pseudonym))
            pos = end if pseudonym else start + 1
    return sorted(replacements)


def _rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, line_start, last_end = [], [], 0, 0
    for line in text.split("\n"):
        for start, end, kind, pseudonym in (
            _find_replacements(line, permutation) if _PII_PREFILTER.search(line) else ()
        ):
            parts += text[last_end : line_start + start], pseudonym
            spans.append((kind, line_start + start, line_start + end))
            last_end = line_start + end
        line_start += len(line) + 1
    return "".join([*parts, text[last_end:]]), spans


def with_pseudonyms(text: str | Column, secret: str, undo: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replaced ``spans`` (kind, start, end), in input code points.

    Null text stays null and has no spans. With ``undo``, the original values are restored, except for
    ambiguous formats: a date may gain or lose a leading zero, "May" is treated as a full month name, and when
    both orders are valid, slash-separated dates are parsed month first and hyphenated dates day first.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    permutation = Permutation(secret.encode(), -1 if undo else 1)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(
            texts, _PII_PREFILTER.pattern
        ).fill_null(False)
        rewritten, spans = [], [[]] * len(texts)
        for row in pc.indices_nonzero(may_contain_pii).to_pylist():
            new_text, spans[row] = _rewrite_text(texts[row].as_py(), permutation)
            rewritten.append(new_text.encode())
        texts = pc.replace_with_mask(
            texts, may_contain_pii, pa.array(rewritten, texts.type)
        )
        return pa.StructArray.from_arrays(
            [texts, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
        )

    return rewrite(make_valid_utf8(text))


def pseudonymize(docs: DataFrame, secret: str, undo: bool = False) -> DataFrame:
    """Replace PII in each row's ``text`` with pseudonyms and record the replaced spans in ``pii_spans``.

    Other columns are unchanged, except that an existing ``pii_spans`` is overwritten. Rows are processed
    independently, so null IDs and duplicate rows need no special handling, and no shuffle is required.
    """
    rewritten = with_pseudonyms(col("text").cast("string"), secret, undo)
    result_df = limit_arrow_batch_size(docs).withColumn("pii_spans", rewritten)
    return result_df.withColumns(
        {"text": col("pii_spans.text"), "pii_spans": col("pii_spans.spans")}
    )
