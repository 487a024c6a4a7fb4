WITH figures AS (
    SELECT coalesce(sum(line_total), 0) AS revenue, coalesce(sum(gross_margin), 0) AS margin,
           count(DISTINCT sales_order_id) AS order_count,
           count(DISTINCT (customer_id, version_no)) AS customer_count
    FROM versioned_facts
),
rounded AS (
    SELECT *, (round(revenue, 2) * 100)::BIGINT AS cents,
           CASE WHEN revenue = 0 THEN 0
                ELSE sign(margin) * sign(revenue)
                     * (((2000 * abs(margin) + abs(revenue)) * 10000)::HUGEINT
                        // (20000 * abs(revenue))::HUGEINT)
           END::BIGINT AS per_mille
    FROM figures
)
SELECT revenue, coalesce(margin / nullif(revenue, 0), 0) AS margin_pct, order_count, customer_count,
       format('{}${:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100)
           AS revenue_text,
       format('{}{}.{}%', if(per_mille < 0, '-', ''), abs(per_mille) // 10, abs(per_mille) % 10)
           AS margin_text,
       format('{:,}', order_count) AS order_count_text
FROM rounded
