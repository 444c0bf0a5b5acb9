-- Stock against the wanted levels.
WITH levels AS (
    SELECT t.*,
        CASE WHEN subcategory IN ('SumPrint', 'Card, Greeting', 'Sticker') OR input_product
            THEN coalesce(e.stock_level, reorder_stock_level, 0)
        END::DECIMAL(18, 4) AS stock_level
    FROM style_print_totals AS t
    LEFT JOIN (
        SELECT *
        FROM stock_exceptions
        QUALIFY row_no = max(row_no) OVER (PARTITION BY style, category)
    ) AS e USING (style, category)
    LEFT JOIN (
        SELECT * FROM stock_levels QUALIFY row_no = max(row_no) OVER (PARTITION BY category)
    ) USING (category)
)
SELECT *, (stock_level - least(qty, stock_level))::DECIMAL(18, 4) AS shortfall,
    CASE WHEN final_product AND category != 'Sticker' THEN qty < stock_level END AS queued
FROM levels
