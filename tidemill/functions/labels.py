"""Predicates and transformations for the dotted name and tag map that identify a series.

A predicate on a missing tag evaluates to null, so a filter drops the row even when the predicate is negated.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    try_element_at,
    when,
)

from tidemill.functions.columns import ColumnOrName, resolve_option, column
from tidemill.functions.numbers import COMPARISONS

_GLOB_TO_REGEX = {"*": "[^.]*", "?": "[^.]"}


def tag(key: str, default: str | None = None) -> Column:
    """Return the value of a tag, or ``default`` if it is missing or null."""
    return coalesce(try_element_at("tags", lit(key)), lit(default))


def numeric_tag(key: str) -> Column:
    """Cast a tag to double if it consists of digits with an optional decimal fraction; otherwise return null."""
    return when(tag(key).rlike(r"\A[0-9]+(\.[0-9]+)?\z"), tag(key).cast("double"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tag_condition(key: str, comparison: str, value: str | float) -> Column:
    """Compare a tag with a string or number, or search it for a regex with ``=~`` and ``!~``."""
    if comparison in ("=~", "!~"):
        is_match = tag(key).rlike(value)
        return is_match if comparison == "=~" else ~is_match
    return resolve_option(COMPARISONS, comparison, "comparison")(
        tag(key) if isinstance(value, str) else numeric_tag(key), value
    )


def tag_in(key: str, values: Sequence[str], ignore_case: bool = False) -> Column:
    """Check whether a tag has one of the given values."""
    normalize = ascii_lower if ignore_case else column
    return normalize(tag(key)).isin(*[normalize(lit(value)) for value in values])


def tag_like(key: str, wildcard: str, ignore_case: bool = False) -> Column:
    """Check whether a tag fully matches a wildcard pattern, where ``*`` matches any sequence of characters."""
    pattern = ".*".join(re.escape(part) for part in wildcard.split("*"))
    return tag(key).rlike(rf"(?s{'i' if ignore_case else ''})\A{pattern}\z")


def has_exactly_tags(keys: Sequence[str]) -> Column:
    """Check whether the series has exactly the given tag keys."""
    return sort_array(map_keys("tags")) == lit(sorted(keys)).cast("array<string>")


def name_matches_glob(glob: str) -> Column:
    """Match the full name against a glob: ``*`` and ``?`` match within a segment, and braces list alternatives."""

    def to_regex(text: str) -> str:
        return "".join(_GLOB_TO_REGEX.get(char, re.escape(char)) for char in text)

    parts = re.split(r"\{([^{}]*)\}", glob)
    parts[::2] = [to_regex(part) for part in parts[::2]]
    parts[1::2] = [
        "(?:" + "|".join(map(to_regex, part.split(","))) + ")" for part in parts[1::2]
    ]
    return col("name").rlike(rf"\A{''.join(parts)}\z")


def segments() -> Column:
    """Split the series name into its dot-separated segments."""
    return split("name", r"\.")


def segment(index: int) -> Column:
    """Return the name segment at a zero-based index (negative counts from the end), or null if out of range."""
    return try_element_at(segments(), lit(index + 1 if index >= 0 else index))


def build_name(*parts: int | str) -> Column:
    """Build a dotted name from segments (selected by index) and tag values (selected by key)."""
    return concat_ws(
        ".", *[segment(part) if isinstance(part, int) else tag(part) for part in parts]
    )


def drop_name_segments(*indexes: int) -> Column:
    """Return the name without the segments at the given indexes."""
    return array_join(F.filter(segments(), lambda _, index: ~index.isin(*indexes)), ".")


def name_slice(start: int, stop: int | None = None) -> Column:
    """Return the segments from ``start`` (inclusive) to ``stop`` (exclusive) as a dotted name."""
    length = array_size(segments()) if stop is None else lit(max(stop - start, 0))
    return array_join(F.slice(segments(), lit(start + 1), length), ".")


def natural_sort_key(text: ColumnOrName) -> Column:
    """Build a sort key that compares digit sequences numerically, so ``node2`` sorts before ``node10``."""

    def build_token_key(token: Column) -> Column:
        digits = regexp_extract(token, r"0*([0-9]*)\z", 1)
        return struct(regexp_extract(token, r"\A[^0-9]*", 0), F.length(digits), digits)

    return transform(regexp_extract_all(text, lit("[^0-9]*[0-9]*"), 0), build_token_key)


def tag_entries(
    only: Sequence[str] | None = None, without: Sequence[str] = ()
) -> Column:
    """Return the tags as an array of entries sorted by key, or an empty array if the series has no tags."""
    entries = coalesce(
        map_entries("tags"), array().cast("array<struct<key:string,value:string>>")
    )
    if only is not None:
        entries = F.filter(entries, lambda entry: entry["key"].isin(*only))
    if without:
        entries = F.filter(entries, lambda entry: ~entry["key"].isin(*without))
    return sort_array(entries)


def tag_key(only: Sequence[str] | None = None, without: Sequence[str] = ()) -> Column:
    """Build a string join key that is equal for two series if and only if their selected tags are equal."""
    return to_json(tag_entries(only, without))


def format_series_label(entries: ColumnOrName) -> Column:
    """Format the series name followed by its tag entries, e.g. ``up{env="prod",zone="a"}``."""
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit('="'), entry["value"], lit('"'))
    )
    return concat("name", lit("{"), array_join(pairs, ","), lit("}"))


def replace_tag(target: str, replacement: str, source: str, pattern: str) -> Column:
    """Return the tags with ``target`` set to ``replacement``, which may reference capture groups in ``pattern``.

    The tags are unchanged unless the ``source`` tag fully matches ``pattern``.
    """
    anchored = rf"(?s)\A(?:{pattern})\z"
    other_tags = map_filter("tags", lambda key, _: key != target)
    new_tags = map_concat(
        other_tags,
        create_map(lit(target), regexp_replace(tag(source), anchored, replacement)),
    )
    return when(tag(source).rlike(anchored), new_tags).otherwise(col("tags"))


def render_template(template: str, keep_unknown: bool = False) -> Column:
    """Replace each ``{{key}}`` placeholder with that tag's value.

    A missing or empty tag renders as its key, or remains a placeholder if ``keep_unknown`` is set.
    """
    parts = re.split(r"\{\{\s*(.+?)\s*\}\}", template)
    parts[::2] = [lit(text) for text in parts[::2]]
    parts[1::2] = [
        when(tag(key) != "", tag(key)).otherwise(
            "{{" + key + "}}" if keep_unknown else key
        )
        for key in parts[1::2]
    ]
    return concat(*parts)


def render_alias(template: str, value_column: str = "value") -> Column:
    """Substitute ``$m`` (series name), ``$col`` (value column name), ``$N`` (segment) and ``$tag_KEY`` (tag value).

    ``[[token]]`` is equivalent to ``$token``. Unresolved tokens are left unchanged.
    """

    def resolve_token(token: str) -> Column:
        if token.isdigit():
            return segment(int(token))
        if token.startswith("tag_"):
            return tag(token.removeprefix("tag_"))
        return {
            "m": col("name"),
            "measurement": col("name"),
            "col": lit(value_column),
        }.get(token, lit(None))

    parts = re.split(r"(\$\w+|\[\[[^\[\]]+\]\])", template)
    parts[::2] = [lit(text) for text in parts[::2]]
    parts[1::2] = [
        coalesce(resolve_token(token.strip("$[]")), lit(token)) for token in parts[1::2]
    ]
    return concat(*parts)
