-- The tables of a fully loaded warehouse, stated over the source. All other statements use them.
WITH
extract_span AS (
    SELECT min(extract_ts) AS earliest, max(extract_ts) AS latest FROM customer_extract
),
weighted_lines AS (
    -- Amounts in whole units of 0.0001, so that a share can be rounded exactly once.
    SELECT d.*, h.* EXCLUDE (sales_order_id, rowguid, modified_date),
           (h.tax_amt * 10000)::HUGEINT * (d.line_total * 10000)::HUGEINT AS weighted_tax,
           (h.freight * 10000)::HUGEINT * (d.line_total * 10000)::HUGEINT AS weighted_freight,
           sum((d.line_total * 10000)::HUGEINT) OVER (PARTITION BY d.sales_order_id) AS order_total
    FROM sales_order_detail d
    JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
),
allocated_lines AS (
    SELECT *,
           CASE WHEN order_total = 0 THEN 0
                ELSE sign(weighted_tax) * sign(order_total)
                     * ((2 * abs(weighted_tax) + abs(order_total)) // (2 * abs(order_total)))
           END::DECIMAL(19, 0) * 0.0001 AS allocated_tax_amt,
           CASE WHEN order_total = 0 THEN 0
                ELSE sign(weighted_freight) * sign(order_total)
                     * ((2 * abs(weighted_freight) + abs(order_total)) // (2 * abs(order_total)))
           END::DECIMAL(19, 0) * 0.0001 AS allocated_freight
    FROM weighted_lines
),
products AS (
    SELECT p.*, s.subcategory_name, s.product_category_id, c.category_name
    FROM product p
    LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
    LEFT JOIN product_category c ON c.product_category_id = s.product_category_id
),
territories AS (
    SELECT t.territory_id, t.territory_name, t.country_region_code, c.country_name, t.region_group
    FROM sales_territory t
    LEFT JOIN country_region c ON c.country_region_code = t.country_region_code
    UNION ALL
    SELECT -1, 'Unknown', 'UNK', 'Unknown', 'Unknown'
),
reps AS (
    SELECT r.business_entity_id, r.sales_quota, r.bonus, r.commission_pct, e.hire_date,
           r.territory_id, t.territory_name
    FROM sales_person r
    LEFT JOIN employee e ON e.business_entity_id = r.business_entity_id
    LEFT JOIN sales_territory t ON t.territory_id = r.territory_id
    UNION ALL
    SELECT -1, NULL, 0, 0, NULL, NULL, 'Unknown / Not assigned'
),
staged_customers AS (
    SELECT DISTINCT c.customer_id, c.extract_ts, c.person_id, c.store_id, c.territory_id,
           c.account_number, p.person_type, p.title, coalesce(p.first_name, '') AS first_name,
           p.middle_name, coalesce(p.last_name, '') AS last_name, p.suffix,
           coalesce(p.email_promotion, 0) AS email_promotion, t.country_region_code,
           n.country_name, t.territory_name
    FROM customer_extract c
    LEFT JOIN person_extract p ON p.business_entity_id = c.person_id AND p.extract_ts = c.extract_ts
    LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
    LEFT JOIN country_region n ON n.country_region_code = t.country_region_code
),
fingerprinted_customers AS (
    SELECT *,
           sha256(array_to_string(list_transform(
               [customer_id::VARCHAR, account_number, territory_id::VARCHAR, first_name, last_name,
                email_promotion::VARCHAR, country_region_code],
               lambda field: replace(replace(coalesce(field, ''), '\', '\\'), '|', '\|')
           ), '|')) AS attribute_hash
    FROM staged_customers
),
numbered_customers AS (
    SELECT *,
           (count(*) FILTER (WHERE changed)
               OVER (PARTITION BY customer_id ORDER BY extract_ts))::INT AS version_no
    FROM (
        SELECT *, attribute_hash IS DISTINCT FROM
                  lag(attribute_hash) OVER (PARTITION BY customer_id ORDER BY extract_ts) AS changed
        FROM fingerprinted_customers
    )
),
customer_versions AS (
    SELECT v.*,
           trim(v.first_name || ' ' || v.last_name, ' ') AS customer_name,
           (SELECT max(seen.extract_ts) FROM numbered_customers seen
            WHERE seen.customer_id = v.customer_id AND seen.version_no = v.version_no)
                AS silver_load_date,
           successor.extract_ts AS closed_at,
           successor.extract_ts IS NULL AS is_active,
           CASE WHEN v.version_no = 1 THEN DATE '2000-01-01' ELSE v.extract_ts::DATE END
               AS valid_from,
           coalesce(successor.extract_ts::DATE - 1, DATE '9999-12-31') AS valid_to
    FROM numbered_customers v
    LEFT JOIN numbered_customers successor
        ON successor.changed AND successor.customer_id = v.customer_id
        AND successor.version_no = v.version_no + 1
    WHERE v.changed
),
facts AS (
    SELECT l.sales_order_id, l.sales_order_detail_id, l.customer_id, l.product_id, l.modified_date,
           l.order_date::DATE AS order_day,
           strftime(l.order_date, '%Y%m%d')::INT AS date_key,
           year(l.order_date)::INT AS calendar_year,
           quarter(l.order_date)::INT AS calendar_quarter,
           month(l.order_date)::INT AS calendar_month,
           l.order_qty::INT AS order_qty, l.unit_price, l.unit_price_discount, l.line_total,
           p.standard_cost,
           l.allocated_tax_amt::DECIMAL(19, 4) AS tax_amt,
           l.allocated_freight::DECIMAL(19, 4) AS freight,
           (l.line_total - p.standard_cost * l.order_qty)::DECIMAL(19, 4) AS gross_margin,
           p.product_name, p.color, p.subcategory_name, p.category_name,
           t.territory_id, t.territory_name, t.country_name, t.region_group,
           coalesce(r.business_entity_id, -1) AS sales_person_id
    FROM allocated_lines l
    JOIN products p ON p.product_id = l.product_id
    LEFT JOIN sales_territory known ON known.territory_id = l.territory_id
    JOIN territories t ON t.territory_id = coalesce(known.territory_id, -1)
    LEFT JOIN sales_person r ON r.business_entity_id = l.sales_person_id
    WHERE year(l.order_date) BETWEEN 2010 AND 2030
      AND l.customer_id IN (SELECT customer_id FROM customer_extract)
),
versioned_facts AS (
    SELECT f.*, v.version_no, v.customer_name, v.country_name AS customer_country_name,
           v.territory_name AS customer_territory_name
    FROM facts f
    JOIN customer_versions v
        ON v.customer_id = f.customer_id AND f.order_day BETWEEN v.valid_from AND v.valid_to
),
customer_figures AS (
    SELECT customer_id, (DATE '2014-12-31' - max(order_day))::INT AS recency_days,
           count(DISTINCT sales_order_id) AS frequency, sum(line_total) AS monetary
    FROM facts
    GROUP BY customer_id
),
customer_scores AS (
    SELECT *,
           ntile(5) OVER (ORDER BY recency_days, customer_id)::INT AS r_score,
           ntile(5) OVER (ORDER BY frequency DESC, customer_id)::INT AS f_score,
           ntile(5) OVER (ORDER BY monetary DESC, customer_id)::INT AS m_score
    FROM customer_figures
),
screened_changes AS (
    SELECT DISTINCT *,
           CASE WHEN change_op NOT IN ('I', 'U', 'D') THEN 'bad_op'
                WHEN change_op = 'D' THEN NULL
                WHEN order_date IS NULL OR order_status IS NULL OR customer_id IS NULL
                     OR sub_total IS NULL OR tax_amt IS NULL OR freight IS NULL THEN 'missing_value'
                WHEN length(order_comment) > 128 THEN 'too_long'
           END AS reject_reason
    FROM web_order_changes
),
deciding_changes AS (
    SELECT *, count(*) OVER (PARTITION BY sales_order_id) AS valid_changes
    FROM screened_changes
    WHERE reject_reason IS NULL
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY sales_order_id)
)
