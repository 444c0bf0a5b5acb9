-- Item keys used in a sheet but missing from the master.
WITH uses (source, row_id, item) AS (
    SELECT 'count_sheet', row_no, item FROM count_cells
    UNION ALL SELECT 'purchase_log', purchase_id, item FROM purchase_log
    UNION ALL SELECT 'production_log', row_no, item_made FROM production_log
    UNION ALL SELECT 'rework_log', row_no, unnest([input_item, output_item]) FROM rework_log
    UNION ALL SELECT 'sales_sheet', row_no, item FROM sales_cells
)
SELECT source, item, count(*) AS mentions, min(row_id) AS first_row_id,
    (SELECT min(m.item) FROM item_master AS m WHERE lower(trimmed(m.item)) = lower(trimmed(u.item)))
        AS suggestion
FROM uses AS u
ANTI JOIN item_master USING (item)
WHERE item IS NOT NULL
GROUP BY source, item
