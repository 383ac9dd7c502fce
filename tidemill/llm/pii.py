"""Detect and redact PII: regexes find candidate spans, validators confirm them and context words adjust the score.

All logic is built from per-row column expressions, so there is no shuffle. The patterns use possessive quantifiers and
match only from the start of a character run, which keeps matching linear and avoids stack overflows on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tidemill.functions.columns import optimization_barrier
from tidemill.llm.corpus import bind, select_id_and_text

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.25

# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_PATTERN = (
    "example|sample|dummy|placeholder|version|build|invoice|order|serial|isbn|tracking"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Leftmost non-overlapping matches of ``pattern`` that pass ``validator`` get the base ``score``. A nearby ``context``
    word raises the score and a negative context word lowers it. Texts that fail the ``needs`` prefilter are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    needs: str = "[0-9]"
    validator: Callable[[Column], Column] | None = None


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric account number has valid ISO 7064 check digits at positions 3 and 4."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(account, lit(5)), F.left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(match: Column) -> Column:
    return length(_digits(match)).between(14, 19) & passes_luhn(_digits(match))


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = replace(match, lit(" "))
    return length(account).between(15, 34) & passes_mod97(account)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_routing_number(match: Column) -> Column:
    weights = F.array(lit(3), lit(7), lit(1))
    weighted_digits = transform(
        split(match, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
    )
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


# The first five recognizers meet the default threshold in any context. The rest require a positive context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mailto|contact|write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        "ip|address|host|client|login",
        validator=_is_ip,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        0.8,
        "card|visa|mastercard|amex|credit|debit",
        validator=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        "phone|tel|call|mobile|fax",
        r"\+",
        _is_phone,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        0.85,
        "iban|bank|account|transfer",
        validator=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "ssn|social",
        validator=_is_ssn,
    ),
    Recognizer(
        "routing",
        r"[0-9](?<!\w.)[0-9]{8}\b",
        0.3,
        "routing|aba|bank",
        validator=_is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9][ .-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        0.35,
        "phone|tel|call|mobile|fax",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{24,}+",
        0.3,
        "token|key|secret|password|bearer",
        validator=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, the PII ``spans`` scoring at least ``threshold`` and the ``redacted`` text for each input row.

    A span is (kind, start, end, score), with zero-based code point offsets and an exclusive end. Spans are sorted by
    start, then by recognizer; spans of different kinds may overlap. Redaction replaces each group of overlapping spans
    with the kind of its first span, e.g. ``<EMAIL>``. Null text yields no spans and an empty redacted string.
    """
    text = col("text")
    candidates = concat(
        *[
            _find_candidate_spans(text, recognizer, i)
            for i, recognizer in enumerate(recognizers)
        ]
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= threshold))
    spans = transform(
        accepted,
        lambda span: struct(
            *[span[f].alias(f) for f in ("kind", "start", "end", "score")]
        ),
    )
    spans_df = select_id_and_text(documents).withColumn(
        "spans", optimization_barrier(spans)
    )
    return spans_df.select(
        "doc_id", "spans", _redact_spans(text, col("spans")).alias("redacted")
    )


def _find_candidate_spans(
    text: Column, recognizer: Recognizer, recognizer_idx: int
) -> Column:
    """Return a recognizer's candidate spans. Candidates that fail validation have a null score.

    Offsets are derived from the lengths of the matches and the gaps between them. Context is taken from the gaps on
    either side of each match.
    """

    def score_match(match: Column, before: Column, after: Column) -> Column:
        context = concat_ws(
            " ", F.right(before, lit(CONTEXT_CHARS)), F.left(after, lit(CONTEXT_CHARS))
        )
        has_positive, has_negative = (
            context.rlike(f"(?i)(?<![a-z])({words})(?![a-z])").cast("int")
            for words in (recognizer.context, _NEGATIVE_CONTEXT_PATTERN)
        )
        score = F.round(
            least(
                recognizer.score + SUPPORT * has_positive - DOUBT * has_negative,
                lit(1.0),
            ),
            4,
        )
        return (
            when(recognizer.validator(match), score) if recognizer.validator else score
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(recognizer_idx).alias("order"),
                lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                score_match(matches[i], gaps[i], gaps[i + 1]).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            _prefix_scan(offset_deltas, lambda left, right: left + right), build_span
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    candidates = bind(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )
    return coalesce(when(text.rlike(recognizer.needs), candidates), F.array())


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return bind(
        values,
        lambda array: aggregate(
            sequence(lit(0), length(F.bin(size(array)))), array, scan_step
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(substring(prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            substring(array_max(max_ends), size(chars)),
        )

    max_ends = _prefix_scan(spans["end"], greatest)
    redacted = bind(
        split(text, ""), lambda chars: bind(max_ends, lambda ends: redact(chars, ends))
    )
    return when(size(spans) > 0, redacted).otherwise(text)
