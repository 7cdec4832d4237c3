"""Quality labelling of complaint cells and status counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

from blotter.functions.quality import STATUSES, Rule, complaint_rules, raw, with_parts


def annotate_cells(raw_df: DataFrame, rules: list[Rule] | None = None,
                   key: str = "cmplnt_num", seen: Observation | None = None) -> DataFrame:
    """One row per input row and checked column with its value, base type and status.

    Values and statuses are computed once per row, then ``unpivot`` turns the
    22 (value, status) pairs into rows with an Expand step: a narrow,
    code-generated operation with no shuffle.  ``seen`` counts the statuses
    while the rows pass by (see ``observed_counts``).
    """
    rules = rules or complaint_rules()
    flat = with_parts(raw_df).select(
        F.col(key), *[raw(r.column).alias(f"v{i}") for i, r in enumerate(rules)],
        *[r.status().alias(f"s{i}") for i, r in enumerate(rules)])
    if seen is not None:
        flat = flat.observe(seen, *[F.count_if(F.col(f"s{i}") == s).alias(f"{r.column} {s}")
                                    for i, r in enumerate(rules) for s in STATUSES])
    paired = flat.select(key, *[F.struct(F.col(f"v{i}").alias("value"),
                                         F.col(f"s{i}").alias("status")).alias(r.column)
                                for i, r in enumerate(rules)])
    long = paired.unpivot([key], [r.column for r in rules], "column_name", "cell")
    base_types = F.create_map(*[x for r in rules for x in (F.lit(r.column), F.lit(r.base_type))])
    return long.select(key, "column_name", F.col("cell.value").alias("value"),
                       F.element_at(base_types, F.col("column_name")).alias("base_type"),
                       F.col("cell.status").alias("status"))


def observed_counts(seen: Observation) -> list[tuple[str, str, int]]:
    """(column, status, rows) as counted by ``annotate_cells``, once its result is written."""
    return [(*name.rsplit(" ", 1), n) for name, n in seen.get.items() if n]


def status_counts(raw_df: DataFrame, rules: list[Rule] | None = None,
                  by: list[Column] | None = None) -> DataFrame:
    """Rows per checked column and status (optionally per ``by`` group).

    Each row's statuses are computed once and the rows are counted per
    combination of statuses: a hash aggregate whose partial step leaves one
    row per combination per task (a few hundred in practice), so the table is
    scanned once and almost nothing is shuffled.  The combinations are then
    spread into (column, status) pairs and summed.  Statuses that do not
    occur are left out.
    """
    rules = rules or complaint_rules()
    by = by or []
    statuses = with_parts(raw_df).select(*by, *[r.status().alias(f"s{i}")
                                                for i, r in enumerate(rules)])
    group_names = statuses.columns[:len(by)]
    combos = statuses.groupBy(*statuses.columns).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = F.array(*[F.struct(F.lit(r.column).alias("column_name"), F.col(f"s{i}").alias("status"))
                      for i, r in enumerate(rules)])
    return (combos.select(*group_names, F.inline(pairs), "_rows")
            .groupBy(*group_names, "column_name", "status")
            .agg(F.sum("_rows").alias("n")))


def rules_for(columns: list[str]) -> list[Rule]:
    chosen = [r for r in complaint_rules() if r.column in columns]
    return chosen
