"""Detect credentials in text using known patterns and a token randomness model.

Two first-order character Markov models, one for secrets and one for ordinary identifiers, are
trained on labelled samples. A long token is reported if it is much more likely under the secret
model. Counting and scanning use native Spark expressions, and the scan requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playstar.functions.rows import any_of
from playstar.llm.expressions import bind, prefix_sums


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    The span covers the full match, which must end with the value captured by ``group``.

    The last three fields are only prefilters that skip the full search for most texts. A text with
    such a secret must contain one of the ``marks`` substrings and match ``clue``, a cheaper regex.
    ``in_long_token`` means that every match lies within a :data:`LONG_TOKEN` match.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0
    marks: tuple[str, ...] = ()
    clue: str | None = None
    in_long_token: bool = False

    def may_be_in(self, text: Column) -> Column:
        """Return a prefilter condition that is false only if the text has no such secret."""
        has_match = text.rlike(self.clue or self.regex)
        return (
            any_of(map(text.contains, self.marks)) & has_match
            if self.marks
            else has_match
        )


# Java regex uses a lookup table for listed characters, but tests ranges such as a-z sequentially.
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_KEYWORDS = "password|passwd|secret|token|api_?key"
_VALUE_CHARACTER = "[A-Za-z0-9+/_.=-]"

KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        rf"""(?i)({_KEYWORDS})["']?\x20*[:=]\x20*["']?({_VALUE_CHARACTER}+)""",
        group=2,
        min_length=12,
        marks=(":", "="),
        # Match the separator, then look behind, to avoid trying every keyword at every position.
        clue=rf"""[:=](?<=(?i:{_KEYWORDS}|["'\x20])[:=])\x20*["']?{_VALUE_CHARACTER}{{12}}""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}", marks=("AKIA",), in_long_token=True),
    SecretPattern("hex", "[0123456789abcdef]{16,}", in_long_token=True),
)
LONG_TOKEN = SecretPattern("random", f"[{_TOKEN_CHARACTERS}]{{16,}}={{0,2}}")
SECRET_KINDS = [pattern.kind for pattern in (*KNOWN_PATTERNS, LONG_TOKEN)]

ALPHABET = string.ascii_letters + string.digits + "+/_-="
_BIGRAM_REGEX = f"(?=([={_TOKEN_CHARACTERS}][={_TOKEN_CHARACTERS}]))"
_IDENTIFIER_REGEX = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z/_-]{9,}+(?![0-9+=])"
# Weight of the uniform distribution in each model. It is high for secrets so that encodings
# missing from the training samples are still classified as random.
_SECRET_SMOOTHING_WEIGHT = 0.7
_IDENTIFIER_SMOOTHING_WEIGHT = 0.2
_CASE_INSENSITIVE_WEIGHT = 0.25


@dataclass(frozen=True)
class RandomnessModel:
    """ln(P_secret / P_identifier) for each character transition, row-major over the alphabet."""

    log_ratios: tuple[float, ...]

    def evidence(self, tokens: Column) -> Column:
        """Return the log-likelihood ratio of each token in an array; positive suggests a secret."""
        lookup_table = expr(
            f"array({', '.join(f'{ratio:.5f}D' for ratio in self.log_ratios)})"
        )

        def score_token(token: Column, ratios: Column) -> Column:
            return aggregate(
                _steps(token), lit(0.0), lambda acc, index: acc + ratios[index]
            )

        return bind(
            lookup_table,
            lambda ratios: transform(tokens, lambda token: score_token(token, ratios)),
        )


def train(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on all rows of ``sample`` (string) and ``is_secret`` (boolean).

    Rows with a null are ignored. A model without samples is uniform. Only the two transition count
    tables are collected to the driver, and their size is bounded by the alphabet.
    """
    # Aggregate bigrams first so each distinct bigram is looked up in the alphabet only once.
    bigrams = explode(regexp_extract_all("sample", lit(_BIGRAM_REGEX), 1)).alias("pair")
    bigram_counts = (
        samples.select("is_secret", bigrams).groupBy("is_secret", "pair").count()
    )
    transitions = bigram_counts.select(
        "is_secret", explode(_steps(col("pair"))), "count"
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition_index, count in transitions.dropna().collect():
        first, second = divmod(transition_index, len(ALPHABET))
        counts[is_secret][ALPHABET[first] + ALPHABET[second]] = count
    secret_probs = _transition_probabilities(counts[True], _SECRET_SMOOTHING_WEIGHT)
    identifier_probs = _transition_probabilities(
        counts[False], _IDENTIFIER_SMOOTHING_WEIGHT
    )
    return RandomnessModel(
        tuple(math.log(p / q) for p, q in zip(secret_probs, identifier_probs))
    )


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Generate weakly labelled samples for :func:`train` from an unlabelled corpus.

    Known pattern matches are labelled as secrets, other long tokens without digits as identifiers.
    """
    text = coalesce("text", lit(""))

    def label_samples(secrets: Column) -> Column:
        identifiers = array_except(
            regexp_extract_all(text, lit(_IDENTIFIER_REGEX), 0), secrets
        )
        return create_map(lit(True), secrets, lit(False), identifiers)

    samples_by_label = explode(
        bind(_find_known_spans(text)["value"], label_samples)
    ).alias("is_secret", "samples")
    return docs.select(samples_by_label).select(
        "is_secret", explode("samples").alias("sample")
    )


def scan(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = 10.0,
    min_score_per_char: float = 0.4,
) -> DataFrame:
    """Add ``secrets``: an array of (``kind``, ``start``, ``end``) sorted by start, then kind.

    Offsets are zero-based code point positions with an exclusive end. Matches of the same kind are
    leftmost and non-overlapping. An assignment's span starts at its keyword. The kind ``random``
    marks long tokens whose log-likelihood ratio meets both score thresholds, unless a known pattern
    matched the same value at the same position. Null or empty texts have no secrets, long texts are
    scanned in full, and rows are processed independently.
    """
    text = coalesce("text", lit(""))

    def is_random(token: Column, score: Column) -> Column:
        return score >= greatest(lit(min_score), length(token) * min_score_per_char)

    def find_all_spans(tokens: Column) -> Column:
        def find_random_spans(random_mask: Column) -> Column:
            spans = F.filter(
                _find_pattern_spans(text, LONG_TOKEN, tokens),
                lambda _, i: random_mask[i],
            )
            return when(array_contains(random_mask, True), spans).otherwise(array())

        random_mask = zip_with(tokens, model.evidence(tokens), is_random)
        return concat(
            _find_known_spans(text, tokens), bind(random_mask, find_random_spans)
        )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev = get(spans, index - 1)
            is_duplicate = span["start"].eqNullSafe(prev["start"]) & span[
                "end"
            ].eqNullSafe(prev["end"])
            return (span["kind"] != LONG_TOKEN.kind) | ~is_duplicate

        return F.filter(spans, should_keep)

    def expand_to_full_match(span: Column) -> Column:
        other_fields = (span[name].alias(name) for name in ("order", "end", "kind"))
        return struct(span["match_start"].alias("start"), *other_fields)

    all_spans = bind(_extract_long_tokens(text), find_all_spans)
    secrets = transform(
        sort_array(
            transform(
                bind(sort_array(all_spans), deduplicate_spans), expand_to_full_match
            )
        ),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets)


def _extract_long_tokens(text: Column) -> Column:
    """Extract :data:`LONG_TOKEN` matches, searching only at the start of each token."""
    token_start_regex = f"[^{_TOKEN_CHARACTERS}](?=({LONG_TOKEN.regex}))"
    return regexp_extract_all(concat(lit(" "), text), lit(token_start_regex), 1)


def _find_known_spans(text: Column, long_tokens: Column | None = None) -> Column:
    """Return the spans of known patterns. Passing ``long_tokens`` speeds up the prefilter."""

    def find_spans(pattern: SecretPattern) -> Column:
        use_long_tokens = pattern.in_long_token and long_tokens is not None
        may_match = pattern.may_be_in(
            array_join(long_tokens, " ") if use_long_tokens else text
        )
        matches = regexp_extract_all(text, lit(pattern.regex), 0)
        return when(may_match, _find_pattern_spans(text, pattern, matches)).otherwise(
            array()
        )

    return concat(*map(find_spans, KNOWN_PATTERNS))


def _find_pattern_spans(
    text: Column, pattern: SecretPattern, all_matches: Column
) -> Column:
    """Return the matched values with offsets derived from cumulative gap and match lengths."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all(text, lit(pattern.regex), group)

    def build_match_struct(match: Column, value: Column) -> Column:
        return struct(length(match).alias("size"), value.alias("value"))

    def build_span(match: Column, end: Column) -> Column:
        value = match["value"]
        return struct(
            (end - length(value)).alias("start"),
            lit(SECRET_KINDS.index(pattern.kind)).alias("order"),
            end.alias("end"),
            lit(pattern.kind).alias("kind"),
            value.alias("value"),
            (end - match["size"]).alias("match_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = extract_group(pattern.group) if pattern.group else matches
        spans = zip_with(
            zip_with(matches, values, build_match_struct),
            prefix_sums(strides),
            build_span,
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return F.filter(
        bind(all_matches, locate_matches),
        lambda s: length(s["value"]) >= pattern.min_length,
    )


def _steps(token: Column) -> Column:
    """Return the transition table index of each bigram with both characters in the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        indices = transform(
            codes, lambda code, i: get(codes, i - 1) * len(ALPHABET) + code
        )
        return F.filter(indices, lambda index: index.isNotNull())

    def encode_character(character: Column) -> Column:
        position = F.position(character, lit(ALPHABET))
        return when(position > 0, position - 1)

    return bind(transform(split(token, ""), encode_character), encode_bigrams)


def _transition_probabilities(counts: Counter, smoothing_weight: float) -> list[float]:
    """Estimate P(second | first) by mixing case-sensitive, case-insensitive and uniform models.

    The case-insensitive term lets samples in one naming convention generalise to the others.
    """
    lowercase_counts = Counter()
    for bigram, count in counts.items():
        lowercase_counts[bigram.lower()] += count
    uniform_prob = 1 / len(ALPHABET)

    def normalise(row: list[int]) -> list[float]:
        total = sum(row) + 1
        return [(count + uniform_prob) / total for count in row]

    probabilities = []
    for first in ALPHABET:
        cased_probs = normalise([counts[first + second] for second in ALPHABET])
        uncased_probs = normalise(
            [lowercase_counts[(first + second).lower()] for second in ALPHABET]
        )
        for p, q in zip(cased_probs, uncased_probs):
            empirical_prob = (
                1 - _CASE_INSENSITIVE_WEIGHT
            ) * p + _CASE_INSENSITIVE_WEIGHT * q
            probabilities.append(
                (1 - smoothing_weight) * empirical_prob
                + smoothing_weight * uniform_prob
            )
    return probabilities
