"""Secret detection with regex rules and randomness tests, using only built-in Spark functions.

Texts are scanned in a single pass that keeps only offsets and statistics, so secrets are never
shuffled or stored. Corpus-wide grade thresholds then determine which candidate tokens are reported.
"""

from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from platterwatch.llm.randomness import (
    run_randomness_tests,
    let,
    compute_grade_thresholds,
)
from platterwatch.scratch import materialize


class Rule(NamedTuple):
    """A regex rule that reports capture ``group`` of each leftmost match as a secret.

    The group must be a suffix of the match. Values shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
_CANDIDATE_RULE = Rule(RANDOM_KIND, "[A-Za-z0-9+/_-]{20,}")
_SUMS_PER_BLOCK = 128


def _prefix_sums(initial: Column, values: Column) -> Column:
    """Return ``initial`` followed by the running sum after each value. Each step copies the array."""
    return aggregate(
        values,
        F.array(initial),
        lambda acc, x: concat(acc, F.array(element_at(acc, -1) + x)),
    )


def _running_totals(values: Column) -> Column:
    """Compute cumulative sums in blocks, to scale to texts with many matches."""
    zero = lit(0).cast("bigint")

    def sum_within_blocks(blocks: Column, offsets: Column) -> Column:
        sums = transform(
            blocks, lambda block, index: _prefix_sums(offsets[index], block)
        )
        return flatten(
            transform(sums, lambda block: F.slice(block, 2, _SUMS_PER_BLOCK))
        )

    def sum_across_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        return let(
            _prefix_sums(zero, totals),
            lambda offsets: sum_within_blocks(blocks, offsets),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(_SUMS_PER_BLOCK))
        return transform(starts, lambda start: F.slice(array, start, _SUMS_PER_BLOCK))

    return let(let(values, split_into_blocks), sum_across_blocks)


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return ``whole, value, end`` per match, deriving end offsets from match and gap lengths."""
    pattern = lit(rule.pattern)

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(full_matches))
        ends = _running_totals(
            zip_with(gaps, full_matches, lambda a, b: length(a) + length(b))
        )
        values = (
            regexp_extract_all(text, pattern, rule.group)
            if rule.group
            else full_matches
        )
        pairs = zip_with(
            full_matches,
            values,
            lambda a, b: struct(a.alias("whole"), b.alias("value")),
        )
        with_offsets = zip_with(
            pairs, ends, lambda match, end: match.withField("end", end)
        )
        return when(size(full_matches) > 0, with_offsets).otherwise(F.array())

    matches = let(regexp_extract_all(text, pattern, 0), locate_matches)
    return F.filter(matches, lambda match: length(match["value"]) >= rule.min_length)


def _match_to_span(match: Column, rule: Rule, whole_match: bool = False) -> Column:
    """Convert a match to a span struct whose field order defines the sort order."""
    return struct(
        (match["end"] - length(match["whole" if whole_match else "value"])).alias(
            "start"
        ),
        lit((*RULES, _CANDIDATE_RULE).index(rule)).alias("precedence"),
        match["end"].alias("end"),
        lit(rule.kind).alias("kind"),
    )


def _find_rule_spans(text: Column, rule: Rule, whole_matches: bool) -> Column:
    return transform(
        _find_matches(text, rule),
        lambda match: _match_to_span(match, rule, whole_matches),
    )


def _score_candidate_tokens(text: Column) -> Column:
    def score_match(match: Column) -> Column:
        test_result = run_randomness_tests(match["value"]).alias("verdict")
        return struct(_match_to_span(match, _CANDIDATE_RULE).alias("span"), test_result)

    return transform(_find_matches(text, _CANDIDATE_RULE), score_match)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id, secrets`` for each ``doc_id, text`` row. A secret is ``start, end, kind``.

    Each rule in :data:`RULES` is applied independently, so matches may overlap. Tokens of 20 or
    more characters that test as random (see :mod:`platterwatch.llm.randomness`) are added with the
    kind ``random``. Spans are end-exclusive code point ranges, sorted by start and then by rule
    order. Null or empty texts have no secrets. Duplicate rows are preserved and each is counted.
    Extra columns are ignored, and empty input produces an empty result.

    An assignment's span covers only its value. With ``whole_matches`` it starts at the key instead.
    """
    text = col("text")
    scanned = materialize(
        docs.select("doc_id", coalesce("text", lit("")).alias("text")).select(
            "doc_id",
            concat(
                *(_find_rule_spans(text, rule, whole_matches) for rule in RULES)
            ).alias("ruled"),
            _score_candidate_tokens(text).alias("tested"),
        )
    )
    thresholds = compute_grade_thresholds(
        scanned.select(inline("tested.verdict")), false_discovery_rate
    )
    threshold_map = create_map(*map(lit, chain(*thresholds.items()))).cast(
        "map<string, bigint>"
    )

    def meets_threshold(token: Column) -> Column:
        return token["verdict"]["grade"] >= try_element_at(
            threshold_map, token["verdict"]["stratum"]
        )

    random_tokens = F.filter("tested", meets_threshold)
    spans = sort_array(concat("ruled", random_tokens["span"]))
    secrets = transform(spans, lambda span: span.dropFields("precedence"))
    return scanned.select("doc_id", secrets.alias("secrets"))
