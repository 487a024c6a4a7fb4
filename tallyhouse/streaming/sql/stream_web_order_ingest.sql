SELECT change_seq, sales_order_id, change_op, commit_ts,
       CASE WHEN reject_reason IS NULL THEN 'bronze' ELSE 'quarantine' END AS destination,
       reject_reason
FROM screened_changes
