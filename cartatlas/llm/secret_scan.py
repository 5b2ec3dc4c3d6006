"""Secret detection and masking, using only built-in Spark functions and no shuffle.

Regexes detect common secret formats. In addition, every long run of a character class is a candidate, and is reported
if any sliding window over it has high Shannon entropy and it matches no allow-list pattern.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.operators.columns import with_computed

# Common secret formats: a value assigned to a credential keyword, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")

# High-entropy false positives: words and paths, numbers, UUIDs, alphabets, placeholders and checksums.
ALLOW_LIST = (
    r"\A[A-Z]?[a-z/_+-]+\z",
    r"\A[A-Z/_+-]+\z",
    r"\A[0-9/_+-]+\z",
    r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"\Asha(1|256|384|512)-",
)


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that reports a run of `alphabet` as `kind` if any `window` reaches `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidates(self) -> str:
        """A regex that matches runs of at least `window` characters from the alphabet."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.1,
    ),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan, such as a running sum or maximum, in O(log n) passes."""
    passes = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    strides = F.transform(
        passes, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )

    def apply_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.when(i < stride, x).otherwise(merge(x, acc[i - stride]))
        )

    return F.aggregate(strides, values, apply_pass)


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of leftmost matches that satisfy `predicate`. Offsets are cumulative match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = _let(lengths, lambda values: _prefix_scan(values, lambda a, b: a + b))
        return F.array_compact(
            F.zip_with(
                matches,
                ends,
                lambda match, end: F.when(predicate(match), build_span(match, end)),
            )
        )

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    all_matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return _let(
        all_matches,
        lambda matches: F.when(F.size(matches) > 0, locate_matches(matches)).otherwise(
            F.array()
        ),
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of `char_class` characters.

    Given the count c of each character, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``. Advancing
    the window changes only two counts, so the sum is updated incrementally from those two terms.
    """
    window = char_class.window
    increments = F.lit(
        [
            (c + 1) * math.log2(c + 1) - c * math.log2(max(c, 1))
            for c in range(window + 1)
        ]
    )
    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(char_class.alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(math.inf).alias("least"),
    )

    def indicator(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    def find_min_total(symbols: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window)
            delta = increments[counts[incoming]] - F.when(
                i >= window, increments[counts[outgoing] - 1]
            ).otherwise(0.0)
            total = state["total"] + F.when(incoming == outgoing, 0.0).otherwise(delta)
            new_counts = F.transform(
                counts,
                lambda count, symbol: count
                + indicator(symbol == incoming)
                - indicator(symbol == outgoing),
            )
            min_total = F.least(state["least"], F.when(i >= window - 1, total))
            return F.struct(
                new_counts.alias("counts"),
                total.alias("total"),
                min_total.alias("least"),
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, advance_window
        )["least"]

    char_indices = F.transform(
        F.split(candidate, ""),
        lambda char: F.position(char, F.lit(char_class.alphabet)),
    )
    return F.round(math.log2(window) - _let(char_indices, find_min_total) / window, 9)


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a text as an array of (`kind`, `start`, `end`) spans.

    Offsets are 0-based code point positions, with `end` exclusive. Spans of different kinds may overlap. They are
    sorted by start, then in the order of `PATTERN_KINDS` and `classes`. Entropy candidates that contain a match of an
    `allow_list` pattern are suppressed; matches of the fixed patterns never are.
    """

    def has_long_value(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_VALUE_LENGTH
        )

    def make_entropy_predicate(
        char_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        return lambda match: ~match.rlike(allow_regex) & (
            peak_entropy(match, char_class) >= char_class.min_bits
        )

    text = F.coalesce(text.cast("string"), F.lit(""))
    spans = F.concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN, lambda _: F.lit(True)),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN, lambda _: F.lit(True)),
        *(
            _find_match_spans(
                text,
                char_class.kind,
                char_class.candidates,
                make_entropy_predicate(char_class),
            )
            for char_class in classes
        ),
    )
    keyed_spans = F.transform(
        spans,
        lambda span, i: F.struct(
            span["start"].alias("start"), i.alias("i"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def mask_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping `secret_spans` in the text with a single `mask`."""

    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    F.substr(text, prev_end + 1, span["start"] - prev_end), F.lit(mask)
                ),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    return F.when(
        F.size(spans) > 0,
        _let(_prefix_scan(spans["end"], F.greatest), build_masked_text),
    ).otherwise(text)


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's `doc_id` and the `secrets` detected by `secret_spans`.

    A null or empty text has no secrets. Texts are never truncated. Each row is scanned independently, even if its id is
    null or duplicated. Other columns are ignored, and an empty input produces an empty result.
    """
    spans = secret_spans(F.col("text"), classes, allow_list)
    return with_computed(documents.select("doc_id", "text"), secrets=spans).drop("text")


def mask_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Mask the secrets in the `text` column. Other columns, null texts and texts without secrets are unchanged."""
    detected_spans = secret_spans(F.col("text"), classes, allow_list)
    return documents.withColumn(
        "text", _let(detected_spans, lambda spans: mask_spans(F.col("text"), spans))
    )
