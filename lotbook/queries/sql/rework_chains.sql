-- Each rebuilt batch followed back one parent at a time.
WITH RECURSIVE ancestors (batch_id, item, root_batch_id, depth) AS (
    SELECT output_batch_id, output_item, output_batch_id, 0 FROM rework_ledger
    UNION ALL
    SELECT batch_id, item, input_batch_id, depth + 1
    FROM ancestors
    JOIN rework_ledger ON output_batch_id = root_batch_id AND input_batch_id IS NOT NULL
)
SELECT a.batch_id, a.item, root_batch_id, u.item AS root_item, made_date AS root_date, depth
FROM ancestors AS a
JOIN production_units AS u ON u.batch_id = root_batch_id
QUALIFY depth = max(depth) OVER (PARTITION BY a.batch_id)
