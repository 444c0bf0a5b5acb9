-- The events of every date that has a row entered after midyear.
SELECT row_no, sales_date, event_id, event_name,
    coalesce(entered_at::DATE, sales_date) > DATE '2026-06-30' AS is_new
FROM event_ledger
QUALIFY bool_or(is_new) OVER (PARTITION BY sales_date)
