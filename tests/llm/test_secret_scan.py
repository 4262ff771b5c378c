"""Secret scanning tests against a pure-Python reference. All credentials are synthetic."""

import hashlib
import math
import random
import re
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from platterwatch.llm import queries, randomness, secret_scan
from platterwatch.scratch import create_small_df
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
ALPHABETS = {encoding.name: encoding.alphabet for encoding in randomness.ENCODINGS}
NON_RANDOM_STRINGS = [
    "getAllRegisteredUserAccountNames",
    "AbstractSingletonProxyFactoryBean2",
    "Donaudampfschifffahrtsgesellschaft",
    "some-long-hyphenated-address-of-a-page",
    "usr/local/share/applications/defaults",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Zx" * 20,
    "0" * 40,
]


def random_token(seed, encoding, length):
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def reference_rule_spans(text):
    matches = [
        (match.start(group), rule_idx, match.end(group), kind)
        for rule_idx, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def test_rules_match_python_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        " = ",
        ":",
        '"',
        "AKIA",
        "ABCD1234",
        "0a" * 9,
        "😀",
        "é\n",
        "x",
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "AKIAEXAMPLEEXAMPLE"),
        *[(3, f'😀 token = "{random_token(0, "hex", 40)}"')] * 2,
        (4, "token=secret: notreported ſecret=notreported AKIASHORT " + "a" * 31),
        (5, "é passwd:hunter2hunter2 " * 3000 + "x " * 200_000 + "f" * 32),
        *((10 + n, "".join(rng.choices(fragments, k=60))) for n in range(200)),
    ]
    result = secret_scan.find_secrets(documents(spark, rows)).collect()
    rule_spans = [
        (
            row.doc_id,
            [tuple(secret) for secret in row.secrets if secret.kind != "random"],
        )
        for row in result
    ]
    assert_same_rows(
        rule_spans, [(doc_id, reference_rule_spans(text)) for doc_id, text in rows]
    )


def test_randomness_statistics_match_reference_formulas(spark):
    samples = [(name, random_token(7, name, 300)) for name in ALPHABETS]
    tokens_df = create_small_df(spark, samples, "encoding string, token string")
    for encoding, text, stats in tokens_df.select(
        "*", randomness.run_randomness_tests(col("token"))
    ).collect():
        alphabet, n = ALPHABETS[encoding], len(text)
        k, counts = len(alphabet), Counter(text)
        chi_squared = sum(
            (counts[symbol] - n / k) ** 2 / (n / k) for symbol in alphabet
        )
        variance = 2 / (9 * (k - 1))
        centred_indices = [alphabet.index(symbol) - (k - 1) / 2 for symbol in text]
        sign_changes = sum(a * b < 0 for a, b in pairwise(centred_indices))
        covariance = sum(a * b for a, b in pairwise(centred_indices))

        assert stats.stratum == f"{encoding}/16"
        cube_root = (chi_squared / (k - 1)) ** (1 / 3)
        assert stats.uniformity == pytest.approx(
            (cube_root - 1 + variance) / math.sqrt(variance)
        )
        assert stats.runs == pytest.approx(
            (sign_changes - (n - 1) / 2) / math.sqrt((n - 1) / 4)
        )
        assert stats.serial == pytest.approx(
            covariance / ((k * k - 1) / 12) / math.sqrt(n - 1)
        )


def test_flags_random_tokens_and_ignores_non_random_strings(spark):
    encodings = ("upper_hex", "base32", "base36", "base62", "base64", "base64url")
    tokens = [
        random_token(seed, encodings[seed % 6], 32 + seed % 30) for seed in range(300)
    ]
    rows = [
        (n, f"é {token} {generate_text(n, 20)}")
        for n, token in enumerate(tokens + NON_RANDOM_STRINGS * 5)
    ]
    secrets_by_id = dict(secret_scan.find_secrets(documents(spark, rows)).collect())

    detected = [
        (2, 2 + len(token), "random") in secrets_by_id[n]
        for n, token in enumerate(tokens)
    ]
    assert statistics.mean(detected) > 0.93
    assert not [
        secret
        for n in range(300, len(rows))
        for secret in secrets_by_id[n]
        if secret.kind == "random"
    ]


def test_detects_each_encoding_at_its_documented_length(spark):
    lines = re.findall(r"^ +(\d+) +(\d+) +(\w.*)$", randomness.__doc__, re.MULTILINE)
    lengths = {
        name: (int(a), int(b)) for a, b, names in lines for name in names.split(", ")
    }
    assert lengths.keys() == ALPHABETS.keys()
    cases = [
        (name, n)
        for name, (min_length, reliable_length) in lengths.items()
        for n in (min_length - 1, reliable_length)
    ]
    rows = [
        (n, random_token(seed, *case))
        for n, case in enumerate(cases)
        for seed in range(200)
    ]
    result = secret_scan.find_secrets(documents(spark, rows)).collect()
    detection_counts = Counter(
        cases[n]
        for n, secrets in result
        for secret in secrets
        if secret.kind == "random"
    )
    for name, (min_length, reliable_length) in lengths.items():
        assert detection_counts[name, min_length - 1] == 0
        assert detection_counts[name, reliable_length] / 200 >= 0.85


def test_grade_threshold_is_stricter_when_secrets_are_rare(spark):
    rows = (
        [("rich", 45)] * 10
        + [("poor", 45), ("poor", 100)]
        + [("poor", 0)] * 1000
        + [("none", 0)]
    )
    grades_df = create_small_df(spark, rows, "stratum string, grade bigint")
    assert randomness.compute_grade_thresholds(grades_df, 0.05) == {
        "rich": 45,
        "poor": 100,
    }


def test_query_hashes_only_rule_based_spans(spark, tmp_path):
    rows = [(1, f'token = "{random_token(0, "hex", 40)}"'), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    rule_spans = "assign:0:49,hex:9:49"
    empty_digest = hashlib.sha256().hexdigest()
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)),
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(rule_spans.encode()).hexdigest(),
                f"{rule_spans},random:9:49",
                1,
            ),
            (2, 0, 0, 0, empty_digest, "", 0),
        ],
    )


def test_query_reports_full_match_spans_and_checks_assigned_value_length(
    spark, tmp_path
):
    cases = {
        "😀 Api_Key' : 'abcd1234' x": (1, 0, 0, "assign:2:22"),
        "password     =     1234567": (0, 0, 0, ""),
        "é\0\r\nSECRET=AKIAEXAMPLE12345": (1, 1, 0, "assign:4:27,access:11:27"),
        "f" * 31 + "apikey=12345678": (1, 0, 1, "hex:0:32,assign:31:46"),
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(rule_spans.encode()).hexdigest())
        for doc_id, (*counts, rule_spans) in enumerate(cases.values())
    ]
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("spans", "n_random"), expected
    )


def test_empty_table(spark):
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()
