"""Check sketch estimates against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from starmart.analytics.sketches import (
    approx_arrival_delay_quantiles,
    approx_distinct_matchups,
)
from starmart.definitions import sql_definition
from tests.support.results import run_sql


@pytest.mark.side_by_side
def test_distinct_counts_are_within_five_percent(spark, any_dir):
    _, counts = run_sql(
        any_dir,
        """SELECT venue, season, count(*), count(DISTINCT striker),
               count(DISTINCT (striker, bowler))
           FROM raw_deliveries WHERE (venue || season || striker || bowler) IS NOT NULL
           GROUP BY ROLLUP (venue, season) HAVING count(*) > 0""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_matchups(spark, any_dir).collect()
    }
    assert len(estimates) == len(counts)
    for venue, season, ball_count, *exact_counts in counts:
        assert estimates[venue, season][0] == ball_count
        for estimate, count in zip(
            estimates[venue, season][1:], exact_counts, strict=True
        ):
            assert abs(estimate - count) <= max(0.05 * count, 2)


@pytest.mark.side_by_side
def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    _, groups = run_sql(
        any_dir,
        f"""SELECT batting_team, list_sort(list(
                floor((epoch_us(received_at) - epoch_us(play_day::TIMESTAMP)) / 1e6)::BIGINT))
            FROM ({sql_definition("dated_deliveries")})
            WHERE batting_team IS NOT NULL AND play_day IS NOT NULL
            GROUP BY ROLLUP (batting_team) HAVING count(*) > 0""",
    )
    estimates = {
        row[0]: row for row in approx_arrival_delay_quantiles(spark, any_dir).collect()
    }
    assert len(estimates) == len(groups)
    for team, delays in groups:
        row, count = estimates[team], len(delays)
        assert (row.row_count, row.max_delay) == (count, delays[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(delays, estimate) >= (quantile - 0.002) * count - 1
