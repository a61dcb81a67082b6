"""Secret detection using known regex patterns and randomness tests on long tokens.

Each token is interpreted in the narrowest encoding that fits it and put through several statistical tests:
chi-squared tests on symbol and symbol-class frequencies, a runs test on the classes, and a serial correlation
test on adjacent symbols. For a random token the sum of squared test scores is small regardless of length,
while for words and identifiers it grows in proportion to length. This gives a p-value, the probability that
ordinary text *of the same length* would look as random. The Benjamini-Hochberg procedure is then applied
to each document's p-values to select findings while controlling the false discovery rate.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.expressions import let, index_range, prefix_sums, text_or_empty


class Shape(NamedTuple):
    """A known secret format. A ``pattern`` match counts if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# A value assigned to a credential-like name, an AWS access key ID, and a long hexadecimal string.
SECRET_PATTERNS = (
    Shape("assign", _ASSIGNMENT_PATTERN, 12, group=2),
    Shape("access", r"AKIA[A-Z0-9]{14,}", 18),
    Shape("hex", r"[0-9a-f]{16,}", 16),
)
RANDOM_KIND = "random"

# The symbol classes of each encoding, narrowest encoding first. The last encoding is the fallback.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
}


@dataclass(frozen=True)
class RandomnessConfig:
    """Thresholds for classifying a token as random.

    ``text_deviation`` is the minimum that each character of ordinary text adds to the sum of squared test
    scores. ``max_deviation`` is a cutoff on that sum, exceeded by about 1 in 10,000 random tokens.
    """

    false_discovery_rate: float = 0.05
    min_length: int = 20
    text_deviation: float = 0.7
    max_deviation: float = 30.0


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with ``start`` and ``end`` offsets in code points."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        increments = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(prefix_sums(increments), 2, F.size(matches))

        def to_span(match: Column, end: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            )

        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, to_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _detect_encoding(token: Column) -> Column:
    """Return a token's ``alphabet`` and class ``bounds``. A token with no digits may be a word, so it uses the fallback."""

    def to_encoding_struct(classes: tuple[str, ...]) -> Column:
        bounds = [len("".join(classes[:count])) for count in range(len(classes) + 1)]
        return F.expr(
            f"named_struct('alphabet', '{''.join(classes)}', 'bounds', array{tuple(bounds)})"
        )

    *narrow_encodings, fallback = ENCODINGS.values()
    candidates = (
        F.when(
            token.rlike(f"^(?=.*[0-9])[{''.join(classes)}]+$"),
            to_encoding_struct(classes),
        )
        for classes in narrow_encodings
    )
    return F.coalesce(*candidates, to_encoding_struct(fallback))


def _array_sum(items: Column, func) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + func(x))


def _symbol_frequency_score(values: Column, alphabet_size: Column) -> Column:
    """Return the chi-squared statistic for uniform symbol frequencies as a one-sided z-score (Wilson-Hilferty)."""
    length, dof = F.size(values), alphabet_size - 1
    sum_of_squares = _array_sum(
        F.array_distinct(values),
        lambda value: F.pow(length - F.size(F.array_remove(values, value)), 2),
    )
    variance = 2 / (9 * dof)
    z_score = (
        F.cbrt((sum_of_squares * alphabet_size / length - length) / dof) - 1 + variance
    ) / F.sqrt(variance)
    return F.greatest(z_score, F.lit(0.0))


def _class_chi_squared(classes: Column, class_probs: Column) -> Column:
    """Return chi-squared for the mix of digits and letters, which is more informative than symbol counts in short tokens."""

    def compute_term(class_id: Column) -> Column:
        expected = class_probs[class_id] * F.size(classes)
        return (
            F.pow(
                F.size(classes) - F.size(F.array_remove(classes, class_id)) - expected,
                2,
            )
            / expected
        )

    return _array_sum(index_range(0, F.size(class_probs)), compute_term)


def _runs_score(classes: Column, class_probs: Column) -> Column:
    """Return the one-sided z-score for too few same-class runs, which distinguishes words from keys."""
    n_pairs = F.size(classes) - 1
    n_repeats = _array_sum(
        index_range(0, n_pairs), lambda i: (classes[i] == classes[i + 1]).cast("int")
    )
    p_pair = _array_sum(class_probs, lambda p: F.pow(p, 2))
    p_triple = _array_sum(class_probs, lambda p: F.pow(p, 3))
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - F.pow(p_pair, 2)
    )
    return F.greatest((n_repeats - n_pairs * p_pair) / F.sqrt(variance), F.lit(0.0))


def _serial_correlation_score(values: Column, alphabet_size: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols."""
    n_pairs = F.size(values) - 1
    mean = (alphabet_size - 1) / 2
    sum_of_products = _array_sum(
        index_range(0, n_pairs), lambda i: (values[i] - mean) * (values[i + 1] - mean)
    )
    return (
        sum_of_products / ((alphabet_size * alphabet_size - 1) / 12) / F.sqrt(n_pairs)
    )


def randomness_deviation(token: Column) -> Column:
    """Return the sum of squared scores across all tests, which is about 4 for a random token."""

    def run_tests(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        bounds = encoding["bounds"]
        alphabet_size = F.length(alphabet)
        class_probs = F.transform(
            index_range(1, F.size(bounds)),
            lambda i: (bounds[i] - bounds[i - 1]) / alphabet_size,
        )

        def score_values(values: Column) -> Column:
            classes = F.transform(
                values,
                lambda value: F.size(F.filter(bounds, lambda bound: bound <= value))
                - 1,
            )
            class_score = let(
                classes,
                lambda arr: _class_chi_squared(arr, class_probs)
                + F.pow(_runs_score(arr, class_probs), 2),
            )
            return (
                class_score
                + F.pow(_symbol_frequency_score(values, alphabet_size), 2)
                + F.pow(_serial_correlation_score(values, alphabet_size), 2)
            )

        characters = F.split(F.translate(token, "-_", "+/"), "")
        return let(
            F.transform(characters, lambda character: F.instr(alphabet, character) - 1),
            score_values,
        )

    return let(_detect_encoding(token), run_tests)


def _text_probability(token: Column, config: RandomnessConfig) -> Column:
    """Return the probability that ordinary text of the same length has a deviation at most as large as the token's.

    The deviation of text follows a non-central chi-squared distribution, whose square root is approximately
    normal. The normal CDF is in turn approximated by the logistic function of Bowling et al. (2009).
    """

    def to_p_value(deviation: Column) -> Column:
        z_score = F.sqrt(deviation) - F.sqrt(
            config.text_deviation * F.length(token) + 3
        )
        cdf = 1 / (1 + F.exp(-1.5976 * z_score - 0.07056 * F.pow(z_score, 3)))
        return F.when(deviation <= config.max_deviation, cdf).otherwise(1.0)

    return let(randomness_deviation(token), to_p_value)


def _find_random_tokens(text: Column, config: RandomnessConfig) -> Column:
    """Return the tokens classified as random. A key may be embedded in a path, so subtokens are tested too."""

    def add_subtokens(tokens: Column) -> Column:
        subtoken_pattern = f"[A-Za-z0-9]{{{config.min_length},}}+"
        subtokens = _find_match_spans(
            text,
            f"(?<=[+/_-]){subtoken_pattern}|(?<![A-Za-z0-9]){subtoken_pattern}(?=[+/_-])",
        )
        has_separator = F.exists(tokens, lambda token: token["match"].rlike("[+/_-]"))
        return F.when(has_separator, F.concat(tokens, subtokens)).otherwise(tokens)

    def add_p_value(token: Column) -> Column:
        p_value = _text_probability(token["match"], config)
        return F.struct(
            p_value.alias("chance"),
            token["start"].alias("start"),
            token["end"].alias("end"),
        )

    def apply_benjamini_hochberg(sorted_tokens: Column) -> Column:
        threshold_step = config.false_discovery_rate / F.size(sorted_tokens)
        passing_ranks = F.transform(
            sorted_tokens,
            lambda token, i: F.when(token["chance"] <= (i + 1) * threshold_step, i + 1),
        )
        return F.slice(
            sorted_tokens, 1, F.coalesce(F.array_max(passing_ranks), F.lit(0))
        )

    full_tokens = _find_match_spans(
        text, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{config.min_length},}}"
    )
    return let(
        F.sort_array(F.transform(let(full_tokens, add_subtokens), add_p_value)),
        apply_benjamini_hochberg,
    )


def _find_pattern_secrets(text: Column, spec: Shape) -> Column:
    def meets_min_length(span: Column) -> Column:
        return (
            F.length(F.regexp_extract(span["match"], spec.pattern, spec.group))
            >= spec.min_length
        )

    return F.filter(_find_match_spans(text, spec.pattern), meets_min_length)


def secret_spans(
    text: Column,
    patterns: tuple[Shape, ...] = SECRET_PATTERNS,
    config: RandomnessConfig = RandomnessConfig(),
) -> Column:
    """Return secrets as ``kind``, ``start`` and ``end`` structs, sorted by start and then by order in ``patterns``.

    Offsets are zero-based code points with an exclusive end. A pattern's span covers its whole match.
    A random token is dropped if the preceding span contains it.
    """
    spans_by_kind = {
        spec.kind: _find_pattern_secrets(text, spec) for spec in patterns
    } | {RANDOM_KIND: _find_random_tokens(text, config)}

    def add_sort_keys(priority: int, kind: str) -> Column:
        def to_entry(match: Column) -> Column:
            span = F.struct(
                F.lit(kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            )
            return F.struct(
                F.array(match["start"], F.lit(priority), -match["end"]).alias("order"),
                span.alias("span"),
            )

        return F.transform(spans_by_kind[kind], to_entry)

    def drop_contained_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["kind"] != RANDOM_KIND)
                | (i == 0)
                | (F.get(spans, i - 1)["end"] < span["end"])
            )

        return F.filter(spans, should_keep)

    sorted_entries = F.sort_array(
        F.concat(
            *(
                add_sort_keys(priority, kind)
                for priority, kind in enumerate(spans_by_kind)
            )
        )
    )
    return let(sorted_entries["span"], drop_contained_spans)


def find_secrets(
    docs: DataFrame,
    patterns: tuple[Shape, ...] = SECRET_PATTERNS,
    config: RandomnessConfig = RandomnessConfig(),
) -> DataFrame:
    """Add a ``secrets`` column containing the ``secret_spans`` of each row's text.

    Rows are scanned independently, so null and duplicate ids have no effect. Null or empty text has no secrets.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty(), patterns, config))
