SELECT DISTINCT * EXCLUDE (received_at) FROM raw_deliveries
