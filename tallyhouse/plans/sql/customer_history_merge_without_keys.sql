SELECT customer_id, version_no,
       CASE (SELECT latest FROM extract_span)
           WHEN extract_ts THEN CASE WHEN version_no = 1 THEN 'new' ELSE 'opened' END
           WHEN closed_at THEN 'closed'
           WHEN silver_load_date THEN 'confirmed'
           ELSE 'untouched'
       END AS merge_action,
       attribute_hash, silver_load_date, is_active, valid_from, valid_to
FROM customer_versions
