-- Dated production orders for whole units.
SELECT row_no, read_time(entry_time) AS entered_at, read_date(production_date) AS made_date,
    item_made AS item, style, subcategory,
    greatest(coalesce(floor(read_number(qty_made)), 0), 0)::BIGINT AS qty
FROM production_log
WHERE made_date > DATE '2024-12-31' AND item_made IS NOT NULL
