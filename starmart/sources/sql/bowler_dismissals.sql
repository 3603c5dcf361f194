-- The kinds of dismissal that are credited to the bowler.
SELECT unnest(['bowled', 'caught', 'lbw', 'stumped', 'caught and bowled', 'hit wicket'])
