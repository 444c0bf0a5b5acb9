-- Material cost per product and month, by kind of component.
WITH parts AS (
    SELECT batch_id, coalesce(subcategory, '') AS kind, -qty::DECIMAL(24, 4) * cost AS value
    FROM production_ledger
    LEFT JOIN item_dimension USING (item)
    WHERE move_type = 'Consumption'
)
SELECT item, date_trunc('month', made_date)::DATE AS month, count(DISTINCT batch_id) AS units,
    sum(IF(kind IN ('Print', 'CStock'), value, 0))::DECIMAL(28, 8) AS artwork,
    sum(IF(kind = 'Backboard', value, 0))::DECIMAL(28, 8) AS backboard,
    sum(IF(kind = 'Sleeve', value, 0))::DECIMAL(28, 8) AS sleeve,
    sum(IF(kind = 'Matting', value, 0))::DECIMAL(28, 8) AS matting,
    sum(IF(kind = 'Frame', value, 0))::DECIMAL(28, 8) AS frame,
    sum(IF(kind NOT IN ('Print', 'CStock', 'Backboard', 'Sleeve', 'Matting', 'Frame'), value, 0))
        ::DECIMAL(28, 8) AS other_cost
FROM production_lots
LEFT JOIN parts USING (batch_id)
GROUP BY ALL
