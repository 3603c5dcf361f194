"""Validation of individual deliveries and overs in the feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    size,
    when,
)

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    has_valid_runs,
    in_allotted_overs,
    is_legal,
    over_number,
)
from starmart.functions.numbers import null_to_zero
from starmart.functions.parsing import iso_date
from starmart.functions.text import is_non_empty
from starmart.operators.joins import BulkLookup
from starmart.sources import feed
from starmart.storage.quarantine import store_with_quarantine


def _build_validation_checks() -> dict[str, Column]:
    """Map each rejection reason to the condition that a valid row must satisfy."""
    was_batting = expr("nullif(player_dismissed, '') IN (striker, non_striker)")
    name_columns = ("batting_team", "bowling_team", "striker", "non_striker", "bowler")
    expected_extras = (
        null_to_zero("wides")
        + null_to_zero("noballs")
        + null_to_zero("byes")
        + null_to_zero("legbyes")
    )
    return {
        "unknown_match": col("has_match_line"),
        "bad_date": iso_date("start_date").isNotNull(),
        "bad_position": col("innings").between(1, 4) & in_allotted_overs(),
        "missing_name": is_non_empty(*name_columns),
        "bad_runs": has_valid_runs(),
        "bad_extras": col("extras") == expected_extras,
        "bad_dismissal": ~is_non_empty("wicket_type") | was_batting,
    }


def with_rejection_reasons(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a ``reasons`` array of failed checks. A check that evaluates to null counts as failed."""
    known_matches = matches.selectExpr(
        "match_number AS match_id", "true AS has_match_line"
    ).distinct()
    joined = BulkLookup(known_matches, ["match_id"]).attach(deliveries)
    check_results = [
        when(condition, "").otherwise(reason)
        for reason, condition in _build_validation_checks().items()
    ]
    reasons = array_remove(array(*check_results), "")
    return joined.select(*deliveries.columns, reasons.alias("reasons"))


def delivery_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the delivery feed and return the invalid rows with all their rejection reasons.

    Full rows are stored as ``checked_deliveries``: valid rows under ``quarantined=false``, ready
    to load, and invalid rows under ``quarantined=true`` for correction.
    """
    checked = with_rejection_reasons(
        feed.deliveries(spark, data_dir), feed.matches(spark, data_dir)
    )
    stored = store_with_quarantine(
        checked, size("reasons") > 0, output_dir, "checked_deliveries"
    )
    return stored.quarantined.select(
        "delivery_id", "received_at", "match_id", "reasons"
    )


def incomplete_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long, short or absent overs, which indicate missing or misrecorded deliveries.

    An over should have six legal balls, although the last over of an innings may have fewer.
    Only the latest version of each delivery is counted, so duplicates never make an over long.
    """
    balls = feed.read_innings_balls(spark, data_dir, "ball", "wides", "noballs")
    overs = (
        balls.filter(in_allotted_overs())
        .groupBy("match_id", "innings", over_number().alias("bowled_over"))
        .agg(count("*").alias("balls"), count_if(is_legal()).alias("legal_balls"))
    )
    # A window partition has at most 50 overs. Each over is exploded to fill the gap before it.
    innings_window = Window.partitionBy("match_id", "innings").orderBy("bowled_over")
    gap_filled = overs.withColumns(
        {
            "previous_over": lag("bowled_over", default=-1).over(innings_window),
            "next_over": lead("bowled_over").over(innings_window),
        }
    ).selectExpr("*", "explode(sequence(previous_over + 1, bowled_over)) AS over_no")
    return gap_filled.selectExpr(
        "match_id",
        "innings",
        "over_no",
        f"""CASE WHEN over_no < bowled_over THEN 'absent'
                 WHEN legal_balls > {BALLS_PER_OVER} THEN 'long'
                 WHEN legal_balls < {BALLS_PER_OVER} AND next_over IS NOT NULL THEN 'short'
            END AS problem""",
        "IF(over_no = bowled_over, balls, 0) AS balls",
        "IF(over_no = bowled_over, legal_balls, 0) AS legal_balls",
    ).filter("problem IS NOT NULL")
