-- Rows that equal an earlier row in all but their id.
WITH twins (source, ids) AS (
    SELECT 'count_sheet', ids
    FROM (SELECT * EXCLUDE (row_no), list(row_no) AS ids FROM count_sheet GROUP BY ALL)
    UNION ALL
    SELECT 'purchase_log', ids
    FROM (SELECT * EXCLUDE (purchase_id), list(purchase_id) AS ids FROM purchase_log GROUP BY ALL)
    UNION ALL
    SELECT 'production_log', ids
    FROM (SELECT * EXCLUDE (row_no), list(row_no) AS ids FROM production_log GROUP BY ALL)
    UNION ALL
    SELECT 'rework_log', ids
    FROM (SELECT * EXCLUDE (row_no), list(row_no) AS ids FROM rework_log GROUP BY ALL)
    UNION ALL
    SELECT 'sales_sheet', ids
    FROM (SELECT * EXCLUDE (row_no), list(row_no) AS ids FROM sales_sheet GROUP BY ALL)
)
SELECT *
FROM (SELECT source, unnest(ids) AS row_id, list_min(ids) AS first_row_id FROM twins)
WHERE row_id != first_row_id
