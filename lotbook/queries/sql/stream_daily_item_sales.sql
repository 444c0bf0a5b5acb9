-- Units sold per day and item.
SELECT sales_date, item, category, sum(s.qty)::DECIMAL(18, 4) AS qty, count(*) AS events
FROM unpivot_sales AS s
LEFT JOIN item_dimension USING (item)
WHERE s.qty > 0
GROUP BY ALL
