"""Mapping ministry labels to canonical names and spending functions.

Rules are evaluated once per distinct label, never per line: the distinct
labels are few even when the lines are billions, so the classified label
table is small, size-checked and broadcast back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.rules import all_matches, any_match, first_match, load_rules

ALIAS_SET = "alias"
OVERRIDE_SET = "override"
DEFAULT_FUNCTION = {"function_v1": "AUTRE", "function_v2": "NON_CLASSIFIE"}
UNCLASSIFIED = DEFAULT_FUNCTION["function_v2"]


def canonical_labels(label_norms: DataFrame, rules: DataFrame) -> DataFrame:
    """``(label_norm, canonical_label, matched_priority)`` per distinct label.

    The first alias rule, by priority, whose pattern is found in the label
    names it; a label no rule matches keeps its own text.
    """
    aliases = load_rules(rules, ALIAS_SET)
    norm = F.col("label_norm")
    return (
        label_norms.select("label_norm").distinct()
        .withColumn("matched_priority", first_match(norm, aliases, "priority"))
        .withColumn(
            "canonical_label",
            F.coalesce(first_match(norm, aliases, "label"), norm),
        )
        .select("label_norm", "canonical_label", "matched_priority")
    )


def classify_labels(canonical: DataFrame, rules: DataFrame,
                    rule_set: str = "function_v2") -> DataFrame:
    """``(rule_set, canonical_label, function, source)`` per distinct label.

    The first rule of ``rule_set`` wins; otherwise an override rule matching
    one of the label's normalised forms (``label_norm``; without that column,
    the label itself); otherwise the set's default. Overrides never replace a rule.
    """
    ruled = load_rules(rules, rule_set)
    overrides = load_rules(rules, OVERRIDE_SET)
    label = F.col("canonical_label")
    by_rule = first_match(label, ruled)
    printed = F.col("label_norm" if "label_norm" in canonical.columns else "canonical_label")
    override = F.struct(first_match(printed, overrides, "priority").alias("priority"),
                        first_match(printed, overrides).alias("label"))
    return (
        canonical.withColumn("override", F.when(any_match(printed, overrides), override))
        .groupBy("canonical_label").agg(F.min("override").alias("override"))
        .select("canonical_label", by_rule.alias("by_rule"), F.col("override.label").alias("by_override"))
        .select(
            F.lit(rule_set).alias("rule_set"),
            "canonical_label",
            F.coalesce("by_rule", "by_override", F.lit(DEFAULT_FUNCTION[rule_set])).alias("function"),
            F.when(F.col("by_rule").isNotNull(), "rule")
            .when(F.col("by_override").isNotNull(), "override")
            .otherwise("default").alias("source"),
        )
    )


def taxonomy_coverage(classified: DataFrame, fail_above: float = 5.0,
                      warn_above: float = 2.0) -> DataFrame:
    """Distinct labels per function, their share, and a coverage verdict."""
    per_function = classified.groupBy("function").agg(
        F.countDistinct("canonical_label").alias("n_labels")
    )
    totals = classified.agg(
        F.countDistinct("canonical_label").alias("total"),
        F.countDistinct(
            F.when(F.col("function") == UNCLASSIFIED, F.col("canonical_label"))
        ).alias("unclassified"),
    ).first()
    total = totals["total"]
    unclassified_pct = 100.0 * totals["unclassified"] / total if total else None
    return (
        per_function.select(
            "function",
            "n_labels",
            F.try_divide(100.0 * F.col("n_labels"), F.lit(total)).alias("share_pct"),
            F.lit(unclassified_pct).cast("double").alias("unclassified_pct"),
        )
        .withColumn(
            "verdict",
            F.when(F.col("unclassified_pct") > fail_above, "fail")
            .when(F.col("unclassified_pct") > warn_above, "warn")
            .otherwise("pass"),
        )
    )


def compare_taxonomies(canonical: DataFrame, rules: DataFrame,
                       old: str = "function_v1", new: str = "function_v2") -> DataFrame:
    """Unclassified distinct labels under two rule sets (overrides ignored)."""
    label = F.col("canonical_label")
    labels = canonical.select("canonical_label").distinct().withColumns(
        {
            "hit_old": any_match(label, load_rules(rules, old)),
            "hit_new": any_match(label, load_rules(rules, new)),
        }
    )
    n = F.count(F.lit(1))
    return labels.agg(
        n.alias("n_labels"),
        F.count_if(~F.col("hit_old")).alias("unclassified_old"),
        F.count_if(~F.col("hit_new")).alias("unclassified_new"),
    ).select(
        "n_labels",
        "unclassified_old",
        "unclassified_new",
        F.try_divide(100.0 * F.col("unclassified_old"), F.col("n_labels")).alias("pct_old"),
        F.try_divide(100.0 * F.col("unclassified_new"), F.col("n_labels")).alias("pct_new"),
    ).withColumn("difference_pct", F.col("pct_new") - F.col("pct_old"))


def category_members(classified: DataFrame) -> DataFrame:
    """Sorted distinct canonical labels of each function.

    The member list of one function is bounded by the number of distinct
    labels, which the rule tables keep small.
    """
    return (
        classified.select("function", "canonical_label").distinct()
        .groupBy("function")
        .agg(F.sort_array(F.collect_list("canonical_label")).alias("members"))
        .withColumn("n_members", F.size("members").cast("long"))
    )


def audit_rules(canonical: DataFrame, rules: DataFrame, new: str = "function_v2") -> DataFrame:
    """How many distinct texts each rule is found in, and how many of them it decides.

    Alias and override rules are tried on ``label_norm``, function rules on
    ``canonical_label``. A rule decides a text if no rule of its set comes before it; an
    override does so only where no rule of the set ``new`` is found in the canonical label.
    Every rule is tried on every text in one pass, which gives the list of rules per text;
    only their counts are shuffled.
    """
    norms = canonical.select("label_norm", "canonical_label").distinct()
    names = canonical.select("canonical_label").distinct()
    free = ~any_match(F.col("canonical_label"), load_rules(rules, new))
    tried = {ALIAS_SET: (norms, "label_norm", F.lit(True)), OVERRIDE_SET: (norms, "label_norm", free)} | {
        name: (names, "canonical_label", F.lit(True)) for name in DEFAULT_FUNCTION}
    counts = None
    for name, (texts, column, counted) in tried.items():
        hits = texts.select(all_matches(F.col(column), load_rules(rules, name)).alias("hits"), counted.alias("counted"))
        found = hits.select(F.explode("hits").alias("priority"), (F.col("counted") & (F.col("priority") == F.col("hits")[0]))
                            .alias("decided")).groupBy("priority").agg(
            F.count(F.lit(1)).alias("n_matched"), F.count_if("decided").alias("n_decided"))
        found = found.withColumn("rule_set", F.lit(name))
        counts = found if counts is None else counts.unionByName(found)
    matched, decided = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_matched", "n_decided"))
    return rules.dropDuplicates(["rule_set", "priority"]).join(counts, ["rule_set", "priority"], "left").select(
        "rule_set", "priority", "pattern", "label", matched.alias("n_matched"), decided.alias("n_decided"),
        F.when(matched == 0, "unmatched").when(decided == 0, "shadowed").otherwise("active").alias("status"))
