"""Build the star schema from catalog tables and register the results in the session catalog."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from starmart.functions.keys import DEFAULT_SEASON
from starmart.operators.mapping import conform_to_schema
from starmart.plans import star_tables
from starmart.plans.refresh import MissingInputError, new_run_id, refresh_star
from starmart.sources.inputs import INPUT_TABLES, UNSCOPED, RawInputs
from starmart.sources.schemas import RAW_TABLES
from starmart.storage.catalog_tables import register_table, quote_table_name
from starmart.storage.scratch import resolve_output_folder
from starmart.storage.warehouse import Warehouse


def catalog_warehouse_build(
    spark: SparkSession,
    input_database: str,
    output_database: str = "starmart",
    output_dir: str | None = None,
    deliveries_table: str = "raw_deliveries",
    matches_table: str = "raw_matches",
    points_table: str = "raw_points",
    stadiums_table: str = "raw_stadiums",
    season: str = DEFAULT_SEASON,
    run_id: str | None = None,
) -> DataFrame:
    """Build the star schema from four catalog tables, then register and profile its six tables.

    Inputs can use any format the catalog supports. Data files are written to ``output_dir``, and
    the tables in ``output_database`` are created or replaced only after all six writes complete.
    Returns one row per output column with its data type and its row, null and distinct counts.
    """
    source_tables = (deliveries_table, matches_table, points_table, stadiums_table)
    qualified_names = dict(
        zip(
            INPUT_TABLES,
            (quote_table_name(input_database, name) for name in source_tables),
            strict=True,
        )
    )
    if missing := [
        name for name in qualified_names.values() if not spark.catalog.tableExists(name)
    ]:
        raise MissingInputError(missing)
    inputs = [
        conform_to_schema(spark.table(name), RAW_TABLES[table])
        for table, name in qualified_names.items()
    ]
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    refresh_star(
        lambda: RawInputs(*inputs, UNSCOPED), warehouse, season, run_id or new_run_id()
    )

    stats_dfs = []
    for table, schema in star_tables.TABLES.items():
        register_table(
            spark, output_database, table, schema, f"{warehouse.path}/{table}"
        )
        stats_dfs.append(
            _compute_column_stats(
                spark.table(quote_table_name(output_database, table)), table
            )
        )
    return reduce(DataFrame.union, stats_dfs)


def _compute_column_stats(df: DataFrame, table: str) -> DataFrame:
    """Return one row of statistics per column, computed in a single scan.

    Distinct counts are skipped for floating-point columns, where they are rarely meaningful.
    """

    def build_stats_struct(column: str, data_type: str) -> Column:
        is_floating_point = data_type in ("float", "double")
        distinct_count = (
            lit(None).cast("bigint") if is_floating_point else count_distinct(column)
        )
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
            distinct_count.alias("distinct_count"),
        )

    column_stats = array(*(build_stats_struct(*field) for field in df.dtypes)).alias(
        "columns"
    )
    return df.agg(column_stats).select(inline("columns"))
