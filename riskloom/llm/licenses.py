"""Scanning texts for licences with ordered signature rules, in one projection of DataFrame functions.

A text's words are intersected with the rules' keywords, and only the rules of the keywords found run their regular
expressions. Overlapping detections are then resolved by interval containment and priority.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom.llm.columns import (
    ascii_lower,
    inclusive_range,
    bind_once,
    split_words,
    text_or_empty,
    with_struct_fields,
)
from riskloom.llm.license_rules import RULES, Rule

# Words are runs of ASCII letters, ASCII digits and anything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RULE_SCHEMA = "label string, keyword string, pattern string, priority int, is_base boolean, rule_no int"
DETECTION_SCHEMA = "first_word bigint, last_word bigint, label string, priority int, is_base boolean, rule_no int"
MAX_PRIORITY = 100


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add to every row ``n_words``, the ``detections`` in its whole ``text``, their sorted ``labels`` and a ``score``.

    A detection spans ``first_word`` to ``last_word``, counted from 0. It is suppressed by a longer one that contains
    it, and otherwise by one that overlaps it with a higher priority or, in a tie, from an earlier rule. Detections of
    base rules are never suppressed. ``score`` is the highest remaining priority over 100.

    A null or empty text has no words, no detections and score 0. The new columns replace those of the same names;
    repeated rows, null ids and empty tables pass through.
    """

    def report(n_words: Column, detections: Column) -> Column:
        return struct(
            n_words.cast("bigint").alias("n_words"),
            detections.alias("detections"),
            array_sort(array_distinct(detections["label"])).alias("labels"),
            coalesce(array_max(detections["priority"]) / MAX_PRIORITY, lit(0.0)).alias(
                "score"
            ),
        )

    def scan(words: Column) -> Column:
        keywords = array_intersect(
            words, _literal(sorted({rule.keyword for rule in rules}), "array<string>")
        )
        found = bind_once(
            keywords, lambda present: _detect(text_or_empty(), present, rules)
        )
        return bind_once(
            bind_once(found, _resolve_overlaps),
            lambda detections: report(size(words), detections),
        )

    # Full lower-casing is much faster than that of A to Z alone. It moves no word boundary and hides no keyword.
    return with_struct_fields(
        docs, bind_once(split_words(lower(text_or_empty()), SEPARATORS), scan)
    )


def _literal(value: list, data_type: str) -> Column:
    """A large constant in one call; the optimizer folds it."""
    return from_json(lit(json.dumps(value)), data_type)


def _detect(text: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    """All matches of the rules whose keyword is present, in text order."""
    table = [
        rule._asdict() | {"pattern": f" ({rule.pattern})(?= )", "rule_no": n}
        for n, rule in enumerate(rules)
    ]
    gated = F.filter(
        _literal(table, f"array<struct<{RULE_SCHEMA}>>"),
        lambda rule: array_contains(keywords, rule.keyword),
    )

    def run(spaced: Column) -> Column:
        matching = F.filter(gated, lambda rule: regexp_like(spaced, rule.pattern))
        return sort_array(
            flatten(transform(matching, lambda rule: _find_rule_matches(spaced, rule)))
        )

    spaced = regexp_replace(
        concat(lit(" "), ascii_lower(text), lit(" ")), SEPARATORS, " "
    )
    return when(size(keywords) > 0, bind_once(spaced, run)).otherwise(
        array().cast(f"array<struct<{DETECTION_SCHEMA}>>")
    )


def _find_rule_matches(spaced: Column, rule: Column) -> Column:
    """Where one rule matches. Matches are put in angle brackets, which no word holds, and read off the words."""

    def spans(words: Column) -> Column:
        places = inclusive_range(0, size(words) - 1)
        firsts = F.filter(places, lambda at: words[at].startswith("<"))
        lasts = F.filter(places, lambda at: words[at].endswith(">"))
        about = [
            rule[name].alias(name)
            for name in ("label", "priority", "is_base", "rule_no")
        ]
        return zip_with(
            firsts.cast("array<bigint>"),
            lasts.cast("array<bigint>"),
            lambda first, last: struct(
                first.alias("first_word"), last.alias("last_word"), *about
            ),
        )

    return bind_once(
        split_words(regexp_replace(spaced, rule.pattern, lit(" <$1>")), " "), spans
    )


def _suppresses(other: Column, own: Column) -> Column:
    def contains(outer: Column, inner: Column) -> Column:
        return (outer.first_word <= inner.first_word) & (
            outer.last_word >= inner.last_word
        )

    overlaps = (other.first_word <= own.last_word) & (other.last_word >= own.first_word)
    outranks = (other.priority > own.priority) | (other.priority == own.priority) & (
        other.rule_no < own.rule_no
    )
    is_nested = contains(other, own) != contains(own, other)
    return overlaps & when(is_nested, contains(other, own)).otherwise(outranks)


def _resolve_overlaps(found: Column) -> Column:
    """Drop the suppressed detections.

    A rule starts at most one match at a word, which bounds how far apart two overlapping detections are in the
    sorted array. So the work stays linear in a text that is full of notices.
    """

    def within(reach: Column) -> Column:
        def stays(own: Column, at: Column) -> Column:
            neighbours = F.slice(found, greatest(at - reach, lit(0)) + 1, 2 * reach + 1)
            return own.is_base | ~exists(
                neighbours, lambda other: _suppresses(other, own)
            )

        return F.filter(found, stays)

    longest = array_max(
        transform(found, lambda own: own.last_word - own.first_word + 1)
    )
    return bind_once(
        least(longest * size(array_distinct(found["rule_no"])), size(found)).cast(
            "int"
        ),
        within,
    )
