"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation is ranked among all valid values of its format, and
:mod:`platterwatch.llm.feistel` permutes that rank. A pseudonym therefore keeps the original's
length and separators, has valid check digits, and never equals the original. Equal values map to
equal pseudonyms across documents and tasks, regardless of spacing or date format, and distinct
values map to distinct pseudonyms. No lookup table or shuffle is needed.

This is pseudonymization, not anonymization: anyone with the key can restore the values, and small
domains such as dates are vulnerable to frequency analysis.
"""

import datetime
import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from platterwatch.llm.batches import sanitize_text
from platterwatch.llm.feistel import Permutation
from platterwatch.operators.joins import unique_column_name

# Maps (domain name, allowed values per position, value per position) to replacement values.
Cipher = Callable[[str, Sequence[Sequence], Sequence], list]

_FIRST_DAY = datetime.date(1900, 1, 1)
_LAST_DAY = datetime.date(2099, 12, 31)
_DATE_ORDINALS = range(_FIRST_DAY.toordinal(), _LAST_DAY.toordinal() + 1)
# Date formats keyed by separator.
_DATE_FORMATS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}
# Valid area, group and serial numbers for US social security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# IPv4 octet ranges with one, two and three digits.
_OCTETS = (range(10), range(10, 100), range(100, 256))
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _extract_alphanumerics(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _replace_alphanumerics(value: str, symbols: Iterable[str]) -> str:
    """Replace the letters and digits in ``value`` with ``symbols``, preserving separators."""
    symbols = iter(symbols)
    return "".join(next(symbols) if char.isalnum() else char for char in value)


def _alphabet_for(symbol: str) -> str:
    """Return the symbols in the same Unicode category and 128-code-point block, e.g. a-z for q."""
    for alphabet in (digits, ascii_lowercase, ascii_uppercase):
        if symbol in alphabet:
            return alphabet
    block_start = ord(symbol) & ~127
    category = unicodedata.category(symbol)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(char for char in block if unicodedata.category(char) == category)


def _substitute_symbols(exchange: Cipher, domain: str, symbols: str) -> str:
    return "".join(exchange(domain, list(map(_alphabet_for, symbols)), symbols))


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _substitute_email(value: str, exchange: Cipher) -> str:
    """Replace all but the top-level domain. ASCII case is preserved and ignored in the mapping."""
    prefix, dot, tld = value.rpartition(".")
    lowered = prefix.translate(_ASCII_LOWER)
    template = _replace_alphanumerics(prefix, "x" * len(prefix)) + tld.lower()
    pseudonym = _replace_alphanumerics(
        prefix,
        _substitute_symbols(
            exchange, f"email {template}", _extract_alphanumerics(lowered)
        ),
    )
    cased = (
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(prefix, pseudonym)
    )
    return "".join(cased) + dot + tld


def _substitute_iban(value: str, exchange: Cipher) -> str | None:
    symbols = _extract_alphanumerics(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if len(account) < 11 or iban_check_digits(country, account) != check_digits:
        return None
    pseudonym = _substitute_symbols(exchange, f"iban {country}", account)
    return _replace_alphanumerics(
        value, country + iban_check_digits(country, pseudonym) + pseudonym
    )


def _substitute_card(value: str, exchange: Cipher) -> str | None:
    payload = _extract_alphanumerics(value)[:-1]
    if luhn_check_digit(payload) != value[-1]:
        return None
    pseudonym = _substitute_symbols(exchange, "card", payload)
    return _replace_alphanumerics(value, pseudonym + luhn_check_digit(pseudonym))


def _substitute_phone(value: str, exchange: Cipher) -> str:
    """Replace all but the country code prefix: one digit in zones 1 and 7, otherwise two."""
    number = _extract_alphanumerics(value)
    prefix_len = 0 if value[0] != "+" else 1 if number[0] in "17" else 2
    pseudonym = _substitute_symbols(
        exchange, f"phone {number[:prefix_len] or 1}", number[prefix_len:]
    )
    return _replace_alphanumerics(value, number[:prefix_len] + pseudonym)


def _substitute_ssn(value: str, exchange: Cipher) -> str | None:
    parts = list(map(int, value.split("-")))
    if any(part not in valid for part, valid in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*exchange("ssn", _SSN_PARTS, parts))


def _substitute_ipv4(value: str, exchange: Cipher) -> str | None:
    widths, octets = zip(*((len(octet), int(octet)) for octet in value.split(".")))
    octet_ranges = [_OCTETS[width - 1] for width in widths]
    if any(octet not in valid for octet, valid in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, exchange(f"ipv4 {widths}", octet_ranges, octets)))


def _substitute_date(value: str, exchange: Cipher) -> str | None:
    date_format = _DATE_FORMATS[value.strip(digits)[0]]
    try:
        ordinal = datetime.datetime.strptime(value, date_format).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    return datetime.date.fromordinal(
        *exchange("date", [_DATE_ORDINALS], [ordinal])
    ).strftime(date_format)


# Maps each numeric or date PII kind to its regex and the function that validates and replaces it.
_NUMERIC_PII_RULES = {
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _substitute_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _substitute_card,
    ),
    "phone": (
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[2-9](?:(?:[ -]| ?\(|\) ?)?\d){7,14}",
        _substitute_phone,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _substitute_ssn),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _substitute_ipv4),
    "date": (r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _substitute_date),
}
_SUBSTITUTERS = {"email": _substitute_email} | {
    kind: substituter for kind, (_, substituter) in _NUMERIC_PII_RULES.items()
}
# A match must not be adjacent to other digits or letters, except the T in an ISO 8601 timestamp.
_NUMERIC_PII = r"(?a:(?=[\dA-Z+(])(?<![^\W_])(?<!\d\.)(?:{})(?:(?=T\d\d:)|(?![^\W_]|\.\d)))".format(
    "|".join(
        f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _NUMERIC_PII_RULES.items()
    )
)
_EMAIL = (
    r"(?<![\w.%+-])(?P<email>[\w.%+-]{1,256}@(?:[\w-]{1,63}\.){1,16}[A-Za-z]{2,63})"
)
# Every PII format matches this cheap pattern, so most texts can skip the full regex scan.
_PII_PREFILTER = r"@|[0-9][ ./()-]{0,2}[0-9]"


def substitute_pii(
    text: str, key: bytes, direction: int = 1
) -> tuple[str, list[tuple]]:
    """Return the pseudonymized text and the ``start, end, kind`` span of each replacement.

    A ``direction`` of -1 restores the original values instead.
    """
    spans = []

    def permute(domain: str, alphabets: Sequence[Sequence], values: Sequence) -> list:
        rank = 0
        for alphabet, value in zip(alphabets, values):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = Permutation(key, domain, math.prod(map(len, alphabets))).step(
            rank, direction
        )
        replacements = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            replacements.append(alphabet[index])
        return replacements[::-1]

    def replace(match: re.Match) -> str:
        replacement = _SUBSTITUTERS[match.lastgroup](match[0], permute)
        if replacement:
            spans.append((*match.span(), match.lastgroup))
        return replacement or match[0]

    return (
        re.sub(
            f"{_EMAIL}|{_NUMERIC_PII}" if "@" in text else _NUMERIC_PII, replace, text
        ),
        spans,
    )


def _with_substituted_pii(
    docs: DataFrame, key: bytes, direction: int, spans_col: str
) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty")

    @arrow_udf(
        "struct<text string, spans array<struct<start bigint, end bigint, kind string>>>"
    )
    def substitute_pii_udf(texts: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PII_PREFILTER)
        ).to_pylist():
            text, spans = substitute_pii(texts[row].as_py(), key, direction)
            if spans:
                results[row] = text, spans
        return pa.array(results, _RESULT_TYPE)

    result_col = unique_column_name(f"{spans_col}_changed", docs)
    return (
        docs.withColumn(result_col, substitute_pii_udf(sanitize_text("text")))
        .withColumn("text", coalesce(f"{result_col}.text", "text"))
        .withColumn(spans_col, col(result_col)["spans"])
        .drop(result_col)
    )


def pseudonymize(
    docs: DataFrame, key: bytes, spans_col: str = "pseudonyms"
) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms and add their spans as ``start, end, kind``.

    Supported kinds are email, iban, card, phone, ssn, ipv4 and date (1900 to 2099, as 2001-12-31,
    31.12.2001 or 12/31/2001). Values that fail validation are left unchanged. When matches overlap,
    the leftmost takes precedence, then the kind listed first.

    Spans are end-exclusive code point offsets, valid for both the input and the output text. They
    are written to ``spans_col``, overwriting any existing column of that name. All rows and columns
    are preserved, including duplicates, and null or empty texts are left unchanged.
    """
    return _with_substituted_pii(docs, key, 1, spans_col)


def restore(docs: DataFrame, key: bytes, spans_col: str = "pseudonyms") -> DataFrame:
    """Restore the original values replaced by :func:`pseudonymize`."""
    return _with_substituted_pii(docs, key, -1, spans_col)
