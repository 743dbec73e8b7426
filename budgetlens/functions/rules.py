"""Ordered regular-expression rule sets compiled to ``CASE WHEN`` columns.

A rule set is a small configuration table ``(rule_set, priority, pattern,
label)``: the rule with the lowest priority whose pattern is found in the
text wins. Rules are parameters, not data, so the set is read once on the
driver and compiled into one native expression that
every executor evaluates without Python.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    priority: int
    pattern: str
    label: str


_LOADED: "weakref.WeakKeyDictionary[DataFrame, dict[str, list[Rule]]]" = weakref.WeakKeyDictionary()


def load_rule_sets(rules: DataFrame) -> dict[str, list[Rule]]:
    """All rule sets of a rule table, each in priority order (one small read).

    Repeated (set, priority) rows count once. The result is remembered for
    the same DataFrame object, so a job compiling several sets reads once.
    """
    if rules in _LOADED:
        return _LOADED[rules]
    rows = (rules.dropDuplicates(["rule_set", "priority"])
            .select("rule_set", "priority", "pattern", "label").collect())
    sets: dict[str, list[Rule]] = {}
    for r in sorted(rows, key=lambda r: (r["rule_set"], r["priority"])):
        sets.setdefault(r["rule_set"], []).append(Rule(r["priority"], r["pattern"], r["label"]))
    _LOADED[rules] = sets
    return sets


def load_rules(rules: DataFrame, rule_set: str) -> list[Rule]:
    """Rules of one set in priority order."""
    return list(load_rule_sets(rules).get(rule_set, []))


def first_match(col: Column, rules: list[Rule], value: str = "label") -> Column:
    """Value of the first rule whose pattern is found in ``col``, else null.

    ``value`` is ``"label"`` or ``"priority"``.
    """
    expr = None
    for rule in rules:
        out = F.lit(getattr(rule, value))
        cond = col.rlike(rule.pattern)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    if expr is None:
        return F.lit(None).cast("int" if value == "priority" else "string")
    return expr


def any_match(col: Column, rules: list[Rule]) -> Column:
    """True when at least one rule's pattern is found in ``col``."""
    if not rules:
        return F.lit(False)
    return F.coalesce(col.rlike("|".join(f"(?:{r.pattern})" for r in rules)), F.lit(False))


def all_matches(col: Column, rules: list[Rule]) -> Column:
    """Priorities of all rules whose pattern is found in ``col``, first rule first."""
    if not rules:
        return F.array().cast("array<int>")
    return F.array_compact(F.array(*[F.when(col.rlike(r.pattern), F.lit(r.priority)) for r in rules]))
