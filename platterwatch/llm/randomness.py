"""Statistical randomness tests for short tokens, implemented as column expressions.

A token's encoding is the first alphabet below that contains all its characters. Three z-scores
measure how far the token deviates from uniform, independent draws from that alphabet:

- chi-squared on the symbol counts, normalized with the Wilson-Hilferty transformation;
- the number of runs of symbols from the lower and upper halves of the alphabet;
- the serial correlation of adjacent symbols.

These combine into a *distance*, whose square is chi-squared with three degrees of freedom for a
random token of any length. For ordinary text, the distance grows with the square root of the
length, so passing is weak evidence for a short token and strong evidence for a long one. The
*evidence* for randomness is the number of standard deviations by which a token's distance falls
below that of ordinary text of the same length.

The evidence is at most ``drift * sqrt(length)``, and a 5% false discovery rate requires at least
1.65. Tokens below a minimum length are therefore never reported, however random they are. The
second column gives a length at which recall is about 90% or higher when all tokens are random.
Non-random tokens of the same encoding and length reduce that recall.

    minimum   90% recall   encodings
         31          200   decimal, lower, upper
         20           64   base32
         20           40   base36, upper_base36
         20           30   hex, upper_hex, letters, base62, base64, base64url, mixed

Tokens under 20 symbols are not scanned. In practice, tokens made up only of digits or single-case
letters go unreported up to 100 symbols, so such secrets can only be detected by a rule.
"""

import math
import re
from collections.abc import Callable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    floor,
    instr,
    least,
    lit,
    log2,
    octet_length,
    replace,
    signum,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


class Encoding(NamedTuple):
    """A token alphabet. ``drift`` is the minimum ``distance / sqrt(length)`` of ordinary text."""

    name: str
    alphabet: str
    drift: float


_BASE62 = digits + ascii_uppercase + ascii_lowercase
ENCODINGS = (
    Encoding("decimal", digits, 0.3),
    Encoding("hex", digits + "abcdef", 0.8),
    Encoding("upper_hex", digits + "ABCDEF", 0.8),
    Encoding("lower", ascii_lowercase, 0.3),
    Encoding("upper", ascii_uppercase, 0.3),
    Encoding("base32", ascii_uppercase + "234567", 0.65),
    Encoding("base36", digits + ascii_lowercase, 0.7),
    Encoding("upper_base36", digits + ascii_uppercase, 0.7),
    Encoding("letters", ascii_letters, 0.8),
    Encoding("base62", _BASE62, 0.9),
    Encoding("base64", "+/" + _BASE62, 0.9),
    Encoding("base64url", "-_" + _BASE62, 0.9),
    Encoding("mixed", "+/-_" + _BASE62, 0.9),
)

# One in 10,000 random tokens exceeds this distance.
_MAX_DISTANCE = math.sqrt(21.11)
# Correlation between the runs and serial statistics of a random token.
_CORRELATION = -0.75
_GRADES_PER_DEVIATION = 20
_TOP_GRADE = 10 * _GRADES_PER_DEVIATION


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _detect_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        fields = (lit(value).alias(name) for name, value in encoding._asdict().items())
        return when(~token.rlike(f"[^{re.escape(encoding.alphabet)}]"), struct(*fields))

    return coalesce(*map(match_encoding, ENCODINGS))


def _uniformity(token: Column, alphabet: Column) -> Column:
    length = octet_length(token)
    dof = F.length(alphabet) - 1
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: (length - octet_length(replace(token, symbol))) ** 2,
    )
    chi_squared = _total(squared_counts) * (dof + 1) / length - length
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance)


def _standardize_symbols(token: Column, alphabet: Column) -> Column:
    """Return each symbol's alphabet index, standardized to mean 0 and variance 1."""
    size = octet_length(alphabet)
    mean = (size + 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return transform(
        split(token, ""), lambda symbol: (instr(alphabet, symbol) - mean) / stddev
    )


def _compute_statistics(token: Column, encoding: Column) -> Column:
    n_pairs = octet_length(token) - 1
    products = let(
        _standardize_symbols(token, encoding["alphabet"]),
        lambda symbols: zip_with(
            F.slice(symbols, 1, n_pairs),
            F.slice(symbols, 2, n_pairs),
            lambda a, b: a * b,
        ),
    )

    def build_statistics(products: Column) -> Column:
        # A negative product marks a switch between the halves of the alphabet, starting a new run.
        excess_runs = _total(transform(products, lambda product: -signum(product)))
        return struct(
            _uniformity(token, encoding["alphabet"]).alias("uniformity"),
            (excess_runs / sqrt(n_pairs)).alias("runs"),
            (_total(products) / sqrt(n_pairs)).alias("serial"),
        )

    return let(products, build_statistics)


def run_randomness_tests(token: Column) -> Column:
    """Return ``uniformity, runs, serial, stratum, grade`` for a token of two or more symbols.

    The stratum combines the encoding with the length bucket ``floor(2 * log2(length))``. The grade
    is the evidence in units of 1/20 standard deviation, rounded down, or zero if the token fails
    the tests.
    """
    length = octet_length(token)

    def build_result(encoding: Column, stats: Column) -> Column:
        serial_residual_sq = (stats["serial"] - _CORRELATION * stats["runs"]) ** 2 / (
            1 - _CORRELATION**2
        )
        distance = sqrt(
            stats["uniformity"] ** 2 + stats["runs"] ** 2 + serial_residual_sq
        )
        evidence = encoding["drift"] * sqrt(length) - distance
        grade = least(floor(evidence * _GRADES_PER_DEVIATION), lit(_TOP_GRADE))
        return struct(
            *(stats[name].alias(name) for name in ("uniformity", "runs", "serial")),
            concat_ws("/", encoding["name"], floor(2 * log2(length))).alias("stratum"),
            when((distance <= _MAX_DISTANCE) & (evidence > 0), grade)
            .otherwise(0)
            .alias("grade"),
        )

    return let(
        _detect_encoding(token),
        lambda encoding: let(
            _compute_statistics(token, encoding),
            lambda stats: build_result(encoding, stats),
        ),
    )


def _normal_tail(z: Column) -> Column:
    """Return Sampford's tight upper bound on the standard normal tail probability at ``z >= 0``."""
    return 4 * exp(-z * z / 2) / math.sqrt(2 * math.pi) / (3 * z + sqrt(z * z + 8))


def compute_grade_thresholds(
    graded_tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum grade at which a token is classified as random, for each stratum.

    Applies the Benjamini-Hochberg procedure to the ``stratum, grade`` rows of each stratum, with
    ordinary text as the null hypothesis. Strata dominated by words or names require more evidence.
    The procedure runs on counts per grade, so the data stays small: there are at most 201 grades
    per stratum and fewer than 800 strata.
    """
    stratum_window = Window.partitionBy("stratum")
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("grade")))
    critical_value = (
        false_discovery_rate * cumulative_count / F.sum("count").over(stratum_window)
    )
    p_value = _normal_tail(col("grade") / _GRADES_PER_DEVIATION)
    return dict(
        graded_tokens.groupBy("stratum", "grade")
        .count()
        .withColumn("passes", p_value <= critical_value)
        .filter("passes AND grade > 0")
        .groupBy("stratum")
        .min("grade")
        .collect()
    )
