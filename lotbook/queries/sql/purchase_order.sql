-- What to buy.
WITH plans AS (
    SELECT *, (
        SELECT sum(p.shortfall)
        FROM production_queue AS p
        WHERE p.queued AND p.style = q.style AND p.category = q.category AND p.subcategory =
            CASE q.subcategory WHEN 'Print' THEN 'SumPrint' WHEN 'CStock' THEN 'Card, Greeting' END
    ) AS products
    FROM production_queue AS q
)
SELECT item, is_total, subcategory, category, qty, stock_level,
    CASE
        WHEN stock_level IS NULL THEN NULL
        WHEN products IS NULL THEN shortfall
        ELSE greatest(products - qty + stock_level, 0)
    END::DECIMAL(18, 4) AS need,
    CASE
        WHEN products IS NOT NULL THEN need > 0
        WHEN subcategory IN ('Print', 'CStock') THEN NULL
        WHEN category IN ('Supplies', 'Sticker') THEN qty < stock_level
    END AS to_order
FROM plans
