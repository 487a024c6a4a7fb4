SELECT * EXCLUDE (extract_ts, territory_name)
FROM fingerprinted_customers
WHERE extract_ts = (SELECT latest FROM extract_span)
