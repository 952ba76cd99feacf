-- Every raw report of one operator.
SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM pings WHERE operator = 'KV'
