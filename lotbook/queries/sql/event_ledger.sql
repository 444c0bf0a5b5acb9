-- Dated selling events.
SELECT row_no, event_id, read_time(entry_time) AS entered_at, read_date(s.sales_date) AS sales_date,
    event_name, city, total_sales, tabling_costs, event_notes
FROM sales_sheet AS s
WHERE read_date(s.sales_date) > DATE '2024-12-31'
