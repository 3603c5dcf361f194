"""Declarative key constraints and their violation counts.

In tables with multiple uploads, uniqueness and foreign keys are checked within each upload.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from starmart.functions.numbers import null_to_zero
from starmart.operators.id_sets import count_duplicate_ids
from starmart.plans.jobs import star_schema_refresh
from starmart.sources import feed
from starmart.sources.inputs import INPUT_TABLES, get_scope
from starmart.storage.scratch import new_intermediate_folder, store
from starmart.storage.warehouse import Warehouse

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Not-null constraint. Each row with a null value is a violation."""

    name: ClassVar[str] = "not_null"
    table: str
    column: str


@dataclass(frozen=True)
class Unique:
    """Unique constraint. Each occurrence of a non-null value after the first is a violation."""

    name: ClassVar[str] = "unique"
    table: str
    column: str

    def count_violations(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        scope = get_scope(df)
        if dict(df.dtypes)[self.column] == "bigint" and not scope:
            return count_duplicate_ids(df, self.column)
        return df.agg(count(self.column) - count_distinct(*scope, self.column))


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key constraint. Each row whose non-null key has no parent row is a violation."""

    name: ClassVar[str] = "foreign_key"
    table: str
    column: str
    parent_table: str
    parent_column: str

    def count_violations(self, tables: Tables) -> DataFrame:
        child_df = tables[self.table]
        parent_df = tables[self.parent_table]
        scope = get_scope(child_df)
        key_counts = (
            child_df.groupBy(*scope, col(self.column).alias("value")).count().dropna()
        )
        parent_keys = parent_df.select(
            *scope, col(self.parent_column).alias("value")
        ).distinct()
        return key_counts.join(parent_keys, parent_keys.columns, "left_anti").agg(
            null_to_zero(F.sum("count"))
        )


Rule = NotNull | Unique | ForeignKey

# Constraints that the dimension job's lookups rely on.
KEY_RULES: tuple[Rule, ...] = (
    NotNull("raw_deliveries", "match_id"),
    NotNull("raw_deliveries", "striker"),
    NotNull("raw_deliveries", "bowler"),
    NotNull("raw_matches", "match_number"),
    NotNull("raw_points", "team"),
    NotNull("raw_stadiums", "venue"),
    Unique("raw_deliveries", "delivery_id"),
    Unique("raw_matches", "match_number"),
    Unique("raw_points", "team"),
    Unique("raw_stadiums", "venue"),
    ForeignKey("raw_deliveries", "match_id", "raw_matches", "match_number"),
    ForeignKey("raw_matches", "team1", "raw_points", "team"),
    ForeignKey("raw_matches", "team2", "raw_points", "team"),
    ForeignKey("raw_matches", "venue", "raw_stadiums", "venue"),
)

# Constraints that joins across the star schema rely on.
STAR_RULES: tuple[Rule, ...] = (
    Unique("venues", "venue_id"),
    Unique("points_table", "season_id"),
    Unique("matches", "match_id"),
    Unique("players", "player_id"),
    ForeignKey("matches", "venue_id", "venues", "venue_id"),
    ForeignKey("matches", "season_id", "points_table", "season_id"),
    ForeignKey("deliveries", "match_id", "matches", "match_id"),
    ForeignKey("player_stats", "match_id", "matches", "match_id"),
    ForeignKey("player_stats", "player_id", "players", "player_id"),
    NotNull("player_stats", "match_id"),
    NotNull("player_stats", "player_id"),
)


def _build_rule_result(rule: Rule, violations: Column) -> Column:
    return struct(
        lit(rule.table).alias("table_name"),
        lit(rule.column).alias("column_name"),
        lit(rule.name).alias("rule_name"),
        violations.alias("violations"),
    )


def _count_nulls(df: DataFrame, rules: Sequence[NotNull]) -> DataFrame:
    counts = array(
        *(_build_rule_result(rule, count_if(isnull(rule.column))) for rule in rules)
    )
    return df.agg(counts.alias("counts")).select(inline("counts"))


def evaluate_rules(rules: Sequence[Rule], tables: Tables) -> DataFrame:
    """Return one result row per rule from one Spark job. A table's not-null rules share a scan."""
    results, not_null_rules = [], defaultdict(list)
    for rule in rules:
        if isinstance(rule, NotNull):
            not_null_rules[rule.table].append(rule)
        else:
            violations = rule.count_violations(tables).toDF("found")
            results.append(
                violations.select(inline(array(_build_rule_result(rule, col("found")))))
            )
    results += [
        _count_nulls(tables[table], table_rules)
        for table, table_rules in not_null_rules.items()
    ]
    return reduce(DataFrame.union, results).withColumn("passed", col("violations") == 0)


def dq_key_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each not-null, unique and foreign key rule in the raw inputs.

    A duplicate team fans out rows in the match dimension, and an unknown team gets a default key.
    The results, stored as ``rule_outcomes``, show how often that will happen.
    """
    tables = {name: feed.read_table(spark, data_dir, name) for name in INPUT_TABLES}
    return store(evaluate_rules(KEY_RULES, tables), output_dir, "rule_outcomes")


def star_integrity_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the star schema rows that a join would duplicate or drop.

    ``data_dir`` points to an existing warehouse. If it holds raw inputs instead, a warehouse is
    first built in a scratch directory. The results are stored as ``star_rule_outcomes``.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.stamp("player_stats") is None:
        warehouse = Warehouse(spark, new_intermediate_folder(spark))
        star_schema_refresh(spark, data_dir, warehouse.path, file_format="parquet")
    tables = {
        name: warehouse.read(name) for name in {rule.table for rule in STAR_RULES}
    }
    return store(evaluate_rules(STAR_RULES, tables), output_dir, "star_rule_outcomes")
