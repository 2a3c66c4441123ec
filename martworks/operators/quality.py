"""Declarative data-quality rules, quarantine split, rule report and key checks.

A table's rules run in a fixed order and a row leaves at its first failure.
All rules of a table are evaluated in one projection: a ``when`` chain names
the first failed rule, so the clean and rejected outputs come from a single
tagged frame instead of one pass per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A row-level rule. ``passes`` is a Spark SQL predicate over the cleaned columns.

    A predicate that evaluates to null counts as a failure. Non-filtering rules
    only report the table's final row count.
    """

    rule_id: str
    table: str
    description: str
    passes: str = "TRUE"
    filtering: bool = True

    def predicate(self) -> Column:
        return F.coalesce(F.expr(self.passes), F.lit(False))


def clock_literal(clock: datetime | None) -> Column:
    """The run's clock as a timestamp_ntz literal; the query start time when not given."""
    if clock is None:
        return F.localtimestamp()
    return F.lit(clock.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tag_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_rule_id`` and ``dq_failure_reason`` of the first failed rule (null when all pass).

    Each column is one ``CASE`` expression over all rules of the table, in
    rule order, so the first failure wins.
    """
    filtering = [r for r in rules if r.filtering]
    if not filtering:
        return df.withColumns({"dq_rule_id": F.lit(None).cast("string"), "dq_failure_reason": F.lit(None).cast("string")})

    def first_failure(value) -> str:
        arms = " ".join(f"WHEN NOT coalesce(({r.passes}), false) THEN {_sql_text(value(r))}" for r in filtering)
        return f"CASE {arms} END"

    return df.withColumns(
        {
            "dq_rule_id": F.expr(first_failure(lambda r: r.rule_id)),
            "dq_failure_reason": F.expr(first_failure(lambda r: r.description)),
        }
    )


def passed_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("dq_rule_id").isNull()).drop("dq_rule_id", "dq_failure_reason")


def rejected_rows(tagged: DataFrame, columns: Sequence[str], clock: datetime | None = None) -> DataFrame:
    """Quarantined rows: the cleaned values plus failure reason, rule id and rejection time."""
    return tagged.where(F.col("dq_rule_id").isNotNull()).select(
        *columns,
        "dq_failure_reason",
        "dq_rule_id",
        clock_literal(clock).alias("rejection_timestamp"),
    )


RULE_REPORT_SCHEMA = (
    "table_name string, rule_id string, rule_description string, total_records bigint, passed_records bigint, "
    "failed_records bigint, pass_rate_pct double, status string, execution_timestamp timestamp_ntz"
)


def rule_status(pass_rate_pct: Column) -> Column:
    """PASS at 99% or more, WARN at 95% or more, else FAIL."""
    return F.when(pass_rate_pct >= 99, "PASS").when(pass_rate_pct >= 95, "WARN").otherwise("FAIL")


def rule_report(
    tagged: DataFrame,
    table: str,
    rules: Sequence[Rule],
    clock: datetime | None = None,
) -> DataFrame:
    """One row per rule from a single aggregate over the tagged frame.

    A rule sees the rows that passed every earlier rule, so its total is the
    table's row count minus the failures of the rules before it. A
    non-filtering rule reports the final clean row count as seen and passed.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    counts += [F.count_if(F.col("dq_rule_id") == r.rule_id).alias(f"failed_{i}") for i, r in enumerate(rules)]
    totals = tagged.agg(*counts)

    entries = []
    failed_before = F.lit(0).cast("bigint")
    clean_rows = F.col("rows") - sum((F.col(f"failed_{i}") for i in range(len(rules))), F.lit(0))
    for i, rule in enumerate(rules):
        if rule.filtering:
            total = F.col("rows") - failed_before
            failed = F.col(f"failed_{i}")
            failed_before = failed_before + failed
        else:
            total = clean_rows
            failed = F.lit(0).cast("bigint")
        entries.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(rule.rule_id).alias("rule_id"),
                F.lit(rule.description).alias("rule_description"),
                total.cast("bigint").alias("total_records"),
                (total - failed).cast("bigint").alias("passed_records"),
                failed.cast("bigint").alias("failed_records"),
            )
        )
    rows = totals.select(F.inline(F.array(*entries)))
    rate = F.when(
        F.col("total_records") > 0,
        F.rint(F.col("passed_records") / F.col("total_records") * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0),
    ).otherwise(F.lit(0.0))
    return rows.withColumn("pass_rate_pct", rate).withColumns(
        {
            "status": rule_status(F.col("pass_rate_pct")),
            "execution_timestamp": clock_literal(clock),
        }
    )


@dataclass(frozen=True)
class KeyRule:
    """A cross-table rule: every child key must name a parent key."""

    rule_id: str
    child_table: str
    parent_table: str
    key_column: str
    parent_key: str | None = None

    @property
    def parent_column(self) -> str:
        return self.parent_key or self.key_column


def with_parents(child: DataFrame, parent: DataFrame, rule: KeyRule) -> DataFrame:
    """Every child row with ``has_parent``; a null key has none."""
    keys = parent.select(F.col(rule.parent_column).alias("_parent_key")).where("_parent_key is not null").distinct()
    joined = child.join(keys, F.col(rule.key_column) == F.col("_parent_key"), "left")
    return joined.withColumn("has_parent", F.col("_parent_key").isNotNull()).drop("_parent_key")


def orphan_counts(checked: DataFrame, rule: KeyRule) -> DataFrame:
    """One report row for ``rule`` from its child rows with ``has_parent``."""
    return checked.agg(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.child_table).alias("child_table"),
        F.lit(rule.parent_table).alias("parent_table"),
        F.lit(rule.key_column).alias("key_column"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("has_parent").alias("passed_records"),
        F.count_if(~F.col("has_parent")).alias("orphan_records"),
    )


def orphan_rows(checked: DataFrame, rule: KeyRule) -> DataFrame:
    """The order and the key of every child row that breaks ``rule``."""
    return checked.where(~F.col("has_parent")).select(
        F.lit(rule.rule_id).alias("dq_rule_id"),
        F.lit(rule.child_table).alias("child_table"),
        F.lit(rule.parent_table).alias("parent_table"),
        F.lit(rule.key_column).alias("key_column"),
        "order_id",
        F.col(rule.key_column).alias("key_value"),
    )
