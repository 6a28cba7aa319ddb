"""Detect and mask credentials in text using only built-in Spark functions.

Known formats are detected by regex. Keys of unknown format are detected by entropy: a run of
characters from one class is flagged if any sliding window over it has high Shannon entropy,
unless it matches the allow list.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import any_of, alias_columns
from offerloom.llm.expressions import let, prefix_scan, sanitize_text

MASK = "[REDACTED]"

# Sums of c * log2(c) use fixed-point arithmetic so the sliding window does not accumulate rounding error.
_FIXED_POINT_UNIT = 2.0**-30


class SecretFormat(NamedTuple):
    """A regex rule for a known secret format. Matches whose `group` is shorter than `min_length` are ignored."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def accepts(self, match: Column) -> Column:
        return (
            F.length(
                F.regexp_extract(match, self.pattern, self.group)
                if self.group
                else match
            )
            >= self.min_length
        )


class CharacterClass(NamedTuple):
    """An entropy rule that flags a run of `alphabet` if any `window` has at least `min_bits` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretFormat("access", r"AKIA[A-Z0-9]{12,}"),
    SecretFormat("hex", r"[0-9a-f]{32,}"),
)

# More than 90% of uniformly random windows meet these entropy thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # a UUID
    r"^sha(1|256|384|512)-",  # an integrity digest
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)abcdefgh|01234567",  # sequential letters or digits
    r"^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))",  # words, numbers and paths: no letter adjacent to a digit
)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value`, `start` and `end` of each match, deriving offsets from match and gap lengths."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            *alias_columns(value=value, start=end - F.length(value), end=end)
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Check whether any window of `candidate`, a string over the class's alphabet, meets the entropy threshold.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. Sliding by one
    character changes two counts, so the sum is updated with two table lookups.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(window + 2)
    ]
    deltas = F.lit([curr - prev for prev, curr in zip(terms, terms[1:])]).cast(
        "array<long>"
    )
    limit = (
        round(window * (math.log2(window) - char_class.min_bits) / _FIXED_POINT_UNIT)
        + window
    )

    def build_state(counts: Column, total: Column, found: Column) -> Column:
        return F.struct(*alias_columns(counts=counts, total=total, found=found))

    def scan_windows(codes: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            counts = acc["counts"]
            incoming = codes[i]
            outgoing = F.coalesce(F.get(codes, i - window), F.lit(-1))
            change = deltas[counts[incoming]] - F.when(
                outgoing >= 0, deltas[counts[outgoing] - 1]
            ).otherwise(0)
            total = acc["total"] + F.when(incoming != outgoing, change).otherwise(0)
            new_counts = F.transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            return F.when(acc["found"], acc).otherwise(
                build_state(new_counts, total, (i >= window - 1) & (total <= limit))
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
            F.lit(0).cast("long"),
            F.lit(False),
        )
        return F.aggregate(
            F.transform(codes, lambda _, i: i), initial_state, advance_window
        )["found"]

    alphabet = F.lit(char_class.alphabet)
    return let(
        F.transform(
            F.split(candidate, ""),
            lambda character: F.position(character, alphabet) - 1,
        ),
        scan_windows,
    )


def find_secret_spans(
    text: Column,
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the `kind`, `start` and `end` of each secret, as zero-based, end-exclusive code point offsets.

    Spans are sorted by start, then by rule order. Spans of the same kind never overlap. The allow
    list applies only to entropy matches, never to known formats.
    """

    def find_rule_spans(
        full_text: Column, order: int, rule: SecretFormat | CharacterClass
    ) -> Column:
        def is_secret(match: Column) -> Column:
            value = match["value"]
            if isinstance(rule, SecretFormat):
                return rule.accepts(value)
            return ~any_of(
                value.rlike(pattern) for pattern in allow_list
            ) & has_high_entropy(value, rule)

        def to_span(match: Column) -> Column:
            return F.struct(
                *alias_columns(
                    start=match["start"],
                    order=F.lit(order),
                    end=match["end"],
                    kind=F.lit(rule.kind),
                )
            )

        return F.transform(
            F.filter(_find_matches(full_text, rule.pattern), is_secret), to_span
        )

    rules = list(enumerate([*formats, *classes]))
    sorted_spans = let(
        text,
        lambda full_text: F.sort_array(
            F.concat(*(find_rule_spans(full_text, *rule) for rule in rules))
        ),
    )
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each group of overlapping or adjacent `spans` with one `mask`. Spans must be sorted by start."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return F.decode(
            F.concat(
                F.lit(b"\0\0\xfe\xff"),
                F.substr(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, utf32: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (span["start"] > prev_end),
                F.concat(decode_slice(utf32, prev_end, span["start"]), F.lit(mask)),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, build_segment),
            decode_slice(utf32, F.element_at(max_ends, -1), F.length(text)),
        )

    def apply_mask(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
        utf32 = F.encode(text, "UTF-32")
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        masked_text = let(
            utf32,
            lambda encoded: let(
                max_ends, lambda ends: build_masked_text(sorted_spans, ends, encoded)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_mask)


def with_secrets(docs: DataFrame, **rules: Sequence) -> DataFrame:
    """Add a `secrets` column with the spans found in the full `text`. `rules` are passed to `find_secret_spans`.

    Each row, including duplicates, is scanned independently without a shuffle. Null or empty text
    yields no spans. An existing `secrets` column is overwritten.
    """
    return docs.withColumn("secrets", find_secret_spans(sanitize_text(), **rules))


def mask_secrets(docs: DataFrame, mask: str = MASK, **rules: Sequence) -> DataFrame:
    """Mask the secrets in `text`, preserving all rows and columns of `docs`. Null text stays null."""
    masked_text = let(
        sanitize_text(),
        lambda text: mask_spans(text, find_secret_spans(text, **rules), mask),
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), masked_text))
