-- Rows entered after midyear, and whether their date had been posted by then.
SELECT source, row_id, step_date,
    IF(
        min(entry_day) OVER (PARTITION BY source, step_date) <= DATE '2026-06-30',
        'posted_date',
        'new_date'
    ) AS state
FROM activity_rows
WHERE is_dated
QUALIFY entry_day > DATE '2026-06-30'
