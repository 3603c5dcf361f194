SELECT venue_id, venue, city, state, country FROM ${venue_entries}
