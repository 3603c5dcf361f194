-- Each ball once, as last received.
SELECT * FROM raw_deliveries
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY received_at DESC) = 1
