"""Classify rows using declarative rules."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


class Like:
    """A rule that matches any of the SQL `LIKE` patterns, excluding matches of `unless`."""

    def __init__(self, *patterns: str, unless: Iterable[str] = ()):
        self.patterns = patterns
        self.unless = tuple(unless)

    def matches(self, text: Column) -> Column:
        """Return whether the text matches this rule, or null if the text is null."""
        is_included = any_of(text.like(pattern) for pattern in self.patterns)
        return (
            is_included & ~any_of(map(text.like, self.unless))
            if self.unless
            else is_included
        )


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a column's values in a small mapping."""
    return first_match(
        ((key == name, value) for name, value in mapping.items()), default
    )


def classify(
    text: Column, rules: Mapping[str, Like], default: str | None = None
) -> Column:
    """Return the label of the first rule that matches the text."""
    return first_match(
        ((rule.matches(text), label) for label, rule in rules.items()), default
    )


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    labels = array(
        *[
            when(condition, label).otherwise("")
            for label, condition in conditions.items()
        ]
    )
    # Unlike array_compact, array_remove supports codegen.
    return array_remove(labels, "")


def tag(text: Column, rules: Mapping[str, Like]) -> Column:
    """Return an array of the labels of all rules that match the text."""
    return labels_where({label: rule.matches(text) for label, rule in rules.items()})
