-- One row per activity row and problem.
WITH cells AS (
    SELECT 'sales_sheet' AS source, * FROM sales_cells
    UNION ALL
    SELECT 'count_sheet', * FROM count_cells
)
SELECT source, row_id, 'bad_date' AS problem FROM activity_rows WHERE step_date IS NULL
UNION SELECT source, row_id, 'before_opening' FROM activity_rows WHERE NOT is_dated
UNION SELECT source, row_id, 'bad_time' FROM activity_rows WHERE entered_at IS NULL
UNION SELECT source, row_no, 'no_item' FROM cells WHERE item IS NULL
UNION SELECT source, row_no, 'bad_quantity' FROM cells
    WHERE trimmed(cell) != '' AND coalesce(read_number(cell), -1) < 0
UNION SELECT 'purchase_log', purchase_id, 'no_item' FROM purchase_log WHERE item IS NULL
UNION SELECT 'purchase_log', purchase_id, 'bad_quantity' FROM purchase_log
    WHERE coalesce(quantity_bought, 0) <= 0
UNION SELECT 'purchase_log', purchase_id, 'bad_price' FROM purchase_log
    WHERE read_money(price_each) IS NULL
UNION SELECT 'purchase_log', purchase_id, 'bad_status' FROM purchase_log
    WHERE coalesce(status, '') NOT IN ('Active', 'Exhausted')
UNION SELECT 'production_log', row_no, 'no_item' FROM production_log WHERE item_made IS NULL
UNION SELECT 'production_log', row_no, 'bad_quantity' FROM production_log
    WHERE coalesce(read_number(qty_made), 0) < 1
UNION SELECT 'production_log', row_no, 'no_style' FROM production_log
    WHERE coalesce(trimmed(style), '') = ''
UNION SELECT 'rework_log', row_no, 'no_item' FROM rework_log
    WHERE input_item IS NULL OR output_item IS NULL
UNION SELECT 'rework_log', row_no, 'bad_quantity' FROM rework_log WHERE coalesce(qty, 0) < 1
