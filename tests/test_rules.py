"""Ordered rule sets: the lowest priority that matches wins."""

from pyspark.sql import functions as F

from budgetlens.operators import taxonomy

# Made-up rule set for the test: overlapping aliases and an unreachable rule.
RULES = [
    ("alias", 10, r"\bBUDGET ET FINANCES\b", "FINANCES"),
    ("alias", 20, r"\bFINANCES?\b", "FINANCES"),
    ("alias", 30, r"\bBUDGET\b", "BUDGET"),
    ("alias", 40, r"\bSENAT\b", "PARLEMENT"),
    ("alias", 50, r"\bSENAT\b", "SENAT"),
    ("function_v2", 10, r"\bFINANCES\b|\bBUDGET\b", "FINANCES PUBLIQUES"),
    ("function_v2", 20, r"\bSANTE\b", "SANTE"),
    ("override", 10, r"^FONCTION PUBLIQUE$", "ADMINISTRATION"),
    ("override", 10, r"^FONCTION PUBLIQUE$", "ADMINISTRATION"),
]


def _rules(spark):
    return spark.createDataFrame(RULES, "rule_set string, priority int, pattern string, label string")


def test_rule_order_beats_text_order(spark):
    labels = spark.createDataFrame([("BUDGET ET FINANCES",), ("SENAT",), ("PRIMATURE",),
                                    ("BUDGET",)], "label_norm string")
    got = {r["label_norm"]: (r["canonical_label"], r["matched_priority"])
           for r in taxonomy.canonical_labels(labels, _rules(spark)).collect()}
    assert got == {"BUDGET ET FINANCES": ("FINANCES", 10), "SENAT": ("PARLEMENT", 40),
                   "PRIMATURE": ("PRIMATURE", None), "BUDGET": ("BUDGET", 30)}


def test_overrides_match_the_normalised_label(spark):
    rules = spark.createDataFrame([("alias", 1, "^PLAN", "PLANNING"), ("override", 2, "^PLAN ET", "ECONOMY")],
                                  "rule_set string, priority int, pattern string, label string")
    labels = spark.createDataFrame([("PLAN ET BUDGET",), ("PLANNING",), ("SPORT",)], "label_norm string")
    found = taxonomy.classify_labels(taxonomy.canonical_labels(labels, rules), rules).collect()
    assert {(r.canonical_label, r.function, r.source) for r in found} == {
        ("PLANNING", "ECONOMY", "override"), ("SPORT", "NON_CLASSIFIE", "default")}


def test_overrides_only_fill_gaps(spark):
    canon = spark.createDataFrame([("FINANCES",), ("FONCTION PUBLIQUE",), ("TOURISME",)],
                                  "canonical_label string")
    got = {r["canonical_label"]: (r["function"], r["source"])
           for r in taxonomy.classify_labels(canon, _rules(spark)).collect()}
    assert got == {"FINANCES": ("FINANCES PUBLIQUES", "rule"),
                   "FONCTION PUBLIQUE": ("ADMINISTRATION", "override"),
                   "TOURISME": ("NON_CLASSIFIE", "default")}
    v1 = taxonomy.classify_labels(canon, _rules(spark), "function_v1")
    assert {r["function"] for r in v1.filter(F.col("canonical_label") == "TOURISME").collect()} == {"AUTRE"}
