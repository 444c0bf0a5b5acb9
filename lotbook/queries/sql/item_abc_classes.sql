-- Items ranked and classed by cost of goods sold.
SELECT item, value, row_number() OVER by_value AS place,
    (sum(value) OVER by_value - value)::DECIMAL(28, 8) AS value_before,
    CASE
        WHEN value_before < 0.8 * sum(value) OVER () THEN 'A'
        WHEN value_before < 0.95 * sum(value) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (SELECT item, sum(value)::DECIMAL(28, 8) AS value FROM event_item_sales GROUP BY ALL)
WHERE value > 0
WINDOW by_value AS (ORDER BY value DESC, item)
