-- One line per dated event and item.
SELECT row_no, item, entered_at, event_id, sales_date, event_name, subcategory,
    sum(coalesce(read_number(cell), 0))::DECIMAL(18, 4) AS qty
FROM sales_cells
JOIN event_ledger USING (row_no)
LEFT JOIN item_dimension USING (item)
WHERE item IS NOT NULL
GROUP BY ALL
