-- Every unit made or rebuilt, numbered.
SELECT row_number() OVER (ORDER BY made_date, activity DESC, row_no, unit_no) AS batch_id, *
FROM (
    SELECT 'Production' AS activity, row_no, unnest(generate_series(1, qty)) AS unit_no, entered_at,
        made_date, item, style, subcategory
    FROM clean_production
    UNION ALL
    SELECT 'Cannibalization', row_no, unnest(generate_series(1, qty)), entered_at, rework_date,
        output_item, style, subcategory
    FROM rework_orders
)
