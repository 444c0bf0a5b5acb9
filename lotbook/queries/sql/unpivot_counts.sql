-- One line per dated hand count and item.
SELECT row_no, item, read_time(entry_time) AS entered_at, read_date(c.count_date) AS count_date,
    inventory_activity, sum(coalesce(read_number(cell), 0))::DECIMAL(18, 4) AS qty
FROM count_cells
JOIN count_sheet AS c USING (row_no)
WHERE item IS NOT NULL AND read_date(c.count_date) > DATE '2024-12-31'
GROUP BY ALL
