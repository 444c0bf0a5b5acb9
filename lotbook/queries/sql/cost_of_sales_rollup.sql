-- Cost of goods sold by month, category and subcategory, with subtotals.
SELECT (3 - bit_count(grouping(month, category, subcategory)))::INTEGER AS depth, month, category,
    subcategory, sum(s.qty)::DECIMAL(18, 4) AS qty,
    coalesce(sum(s.qty::DECIMAL(24, 4) * cost), 0)::DECIMAL(28, 8) AS value,
    count(DISTINCT row_no) AS events
FROM (
    SELECT l.*, date_trunc('month', sales_date)::DATE AS month, category
    FROM event_sales_ledger AS l
    LEFT JOIN item_dimension USING (item)
) AS s
GROUP BY ROLLUP (month, category, subcategory)
HAVING count(*) > 0
