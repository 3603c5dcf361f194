-- The id that each venue name is looked up as.
SELECT venue, arg_max(venue_id, entry_no) AS venue_id FROM ${venue_entries} GROUP BY venue
