-- The current balls with what each adds to a score; over_no is null outside the fifty overs.
SELECT *,
    coalesce(runs_off_bat, 0) + coalesce(extras, 0) AS total,
    coalesce(wides, 0) <= 0 AND coalesce(noballs, 0) <= 0 AS is_legal,
    coalesce(wicket_type NOT IN ('', 'retired hurt'), false) AS is_wicket,
    CASE WHEN ball >= 0 AND ball < 50 THEN floor(ball)::INT END AS over_no
FROM ${current_balls}
