"""The shared chain from raw report lines to the enriched panel.

``Pipeline`` builds each stage lazily and at most once per instance, so a
job that needs several stages shares them in one plan. The panel, reused
by many branches, is checkpointed to the cluster's shared checkpoint folder
so that later stages neither recompute the consolidation nor depend on its
lineage if an executor is lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from budgetlens.operators import consolidate as cons
from budgetlens.operators import ingest, panel, taxonomy
from budgetlens.session import materialize
from budgetlens.sources.tables import Tables


class Pipeline:
    """Stages of the budget-execution chain over one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    # --- cleaning -----------------------------------------------------------

    @cached_property
    def labels(self) -> DataFrame:
        """Distinct printed labels with normalised form and ministry flag."""
        return ingest.label_lookup(self.tables.execution_lines)

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct execution lines with parsed amount and normalised label."""
        return ingest.ingest_lines(self.tables.execution_lines, labels=self.labels)

    @cached_property
    def ministry_lines(self) -> DataFrame:
        """Distinct ministry lines with only the columns consolidation reads."""
        return ingest.ministry_lines(
            ingest.ingest_lines(self.tables.execution_lines, ingest.CONSOLIDATION_COLUMNS,
                                labels=self.labels))

    @cached_property
    def rules(self) -> DataFrame:
        return self.tables.label_rules

    @cached_property
    def canonical(self) -> DataFrame:
        return taxonomy.canonical_labels(ingest.ministry_label_norms(self.labels), self.rules)

    def classified(self, rule_set: str = "function_v2") -> DataFrame:
        return taxonomy.classify_labels(self.canonical, self.rules, rule_set)

    @cached_property
    def functions(self) -> DataFrame:
        return self.classified("function_v2")

    # --- consolidation and panel ---------------------------------------------

    @cached_property
    def consolidated(self) -> DataFrame:
        return cons.consolidate(self.ministry_lines, self.canonical, self.tables.report_files)

    @cached_property
    def panel(self) -> DataFrame:
        """The budget panel, checkpointed (small: countries × functions × years)."""
        labelled = panel.label_functions(self.consolidated, self.functions)
        built = panel.budget_panel(labelled)
        return materialize(built, "panel")

    @cached_property
    def rated(self) -> DataFrame:
        return panel.execution_rates(self.panel)

    @cached_property
    def indicator_table(self) -> DataFrame:
        repaired = panel.repaired_series(panel.macro_long(self.tables.macro_series), fallback_only=True)
        return panel.indicator_table(repaired)

    @cached_property
    def enriched(self) -> DataFrame:
        """Panel with the eleven indicators and the election flag."""
        return panel.attach_indicators(self.panel, self.indicator_table, self.tables.event_years)

    @cached_property
    def features(self) -> DataFrame:
        """Enriched panel with rates and one-year lags (checkpointed: panel-sized)."""
        return materialize(panel.lag_features(panel.execution_rates(self.enriched)), "features")

    @cached_property
    def function_codes(self) -> DataFrame:
        return panel.function_codes(self.panel)

    @cached_property
    def model_table(self) -> DataFrame:
        return panel.model_table(self.features, self.function_codes)

    @cached_property
    def causal_base(self) -> DataFrame:
        """Model columns for every panel row; each estimate keeps its own complete cases."""
        return panel.model_table(self.features, self.function_codes, required=["election_year"])

    @cached_property
    def flagged(self) -> DataFrame:
        """Rated panel with the whole-panel quantile anomaly flag."""
        return panel.flag_quantile_anomalies(self.rated)
