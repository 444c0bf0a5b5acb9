-- The date and entry time of every row of the five activity sheets.
SELECT source, activity, priority, row_id, read_date(date_text) AS step_date,
    read_time(entry_time) AS entered_at, coalesce(entered_at::DATE, step_date) AS entry_day,
    step_date > DATE '2024-12-31' AS is_dated
FROM (
    SELECT 'count_sheet', 'Inventory', 0, row_no, count_date, entry_time FROM count_sheet
    UNION ALL
    SELECT 'purchase_log', 'Purchase', 1, purchase_id, purchase_date, entry_time FROM purchase_log
    UNION ALL
    SELECT 'production_log', 'Production', 2, row_no, production_date, entry_time
    FROM production_log
    UNION ALL
    SELECT 'rework_log', 'Cannibalization', 3, row_no, rework_date, entry_time FROM rework_log
    UNION ALL
    SELECT 'sales_sheet', 'Sales', 4, row_no, sales_date, entry_time FROM sales_sheet
) AS sheets (source, activity, priority, row_id, date_text, entry_time)
