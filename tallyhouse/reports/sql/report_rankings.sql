WITH entries (ranking, places, member_name, revenue) AS (
    SELECT 'territory', 10, territory_name, sum(line_total) FROM facts GROUP BY territory_name
    UNION ALL
    SELECT 'product', 20, product_name, sum(line_total) FROM facts GROUP BY product_name
)
SELECT ranking,
       row_number() OVER (PARTITION BY ranking ORDER BY revenue DESC, member_name)::INT AS rank_no,
       member_name, revenue
FROM entries
QUALIFY rank_no <= places
