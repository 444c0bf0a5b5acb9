-- Sticker sales split over lots, with a last row for what found none.
WITH drawn AS (
    SELECT ref_id AS row_no, item, purchase_id, drawn_on AS sales_date, qty, cost
    FROM lot_allocations
    WHERE scope = 'resale'
)
SELECT * FROM drawn
UNION ALL
SELECT row_no, item, NULL, sales_date, (qty - coalesce(served, 0))::DECIMAL(18, 4), NULL
FROM unpivot_sales
LEFT JOIN (SELECT row_no, item, sum(qty) AS served FROM drawn GROUP BY ALL) USING (row_no, item)
WHERE subcategory = 'Sticker' AND qty > coalesce(served, 0)
