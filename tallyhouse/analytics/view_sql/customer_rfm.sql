-- Exact quintiles without a global sort: customers are numbered within ranges of the order, and
-- each range is shifted by the size of those before it. A range is 1% of the value; the few
-- small whole values that most customers share are divided further by id. So the number of ranges
-- is bounded, however many customers there are.
WITH figures AS (
    SELECT customer_id,
           datediff(DATE '{as_of}', to_date(string(max(order_date_key)), 'yyyyMMdd')) AS recency_days,
           count(DISTINCT sales_order_id) AS frequency,
           CAST(sum(line_total) AS decimal(38, 4)) AS monetary
    FROM {database}.fact_sales
    GROUP BY customer_id),
ranged AS (
    SELECT *,
           floor(100 * signum(value) * log1p(abs(value))) AS value_range,
           if(axis < 2 AND abs(value) < 90,
              width_bucket(customer_id, 0, greatest(last_id, 1), 256), 0) AS id_range
    FROM (SELECT *, (SELECT max(customer_id) FROM {database}.dim_customer) AS last_id FROM figures)
    LATERAL VIEW posexplode(array(recency_days, -frequency, -monetary)) axes AS axis, value),
offsets AS (
    SELECT axis, value_range, id_range,
           sum(count(*)) OVER (PARTITION BY axis ORDER BY value_range, id_range) - count(*) AS earlier,
           sum(count(*)) OVER (PARTITION BY axis) AS customers
    FROM ranged
    GROUP BY axis, value_range, id_range),
placed AS (
    SELECT /*+ BROADCAST(offsets) */ *, customers div 5 AS small, customers % 5 AS large_tiles,
           earlier - 1 + row_number() OVER (
               PARTITION BY axis, value_range, id_range ORDER BY value, customer_id) AS place
    FROM ranged JOIN offsets USING (axis, value_range, id_range)),
scores AS (
    SELECT customer_id, recency_days, frequency, monetary,
           max(score) FILTER (WHERE axis = 0) AS r_score,
           max(score) FILTER (WHERE axis = 1) AS f_score,
           max(score) FILTER (WHERE axis = 2) AS m_score
    FROM (SELECT *, 1 + int(if(place < large_tiles * (small + 1), place div (small + 1),
                               (place - large_tiles) div small)) AS score
          FROM placed)
    GROUP BY ALL)
SELECT customer_id, customer_name, country_name, recency_days, frequency, monetary,
       r_score, f_score, m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 4 AND m_score <= 2 THEN 'At risk'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'Cannot lose them'
            ELSE 'Standard'
       END AS segment
FROM scores JOIN {database}.dim_customer USING (customer_id)
WHERE is_current
