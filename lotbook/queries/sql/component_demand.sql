-- The supplies and artwork that each unit needs.
SELECT batch_id, component, made_date, activity, count(*) AS qty
FROM (
    SELECT batch_id, component, made_date, activity
    FROM production_units
    JOIN unpivot_bom USING (subcategory)
    UNION ALL
    SELECT batch_id, trimmed(style) || IF(trimmed(subcategory) ILIKE 'card%', '-CSto', '-Prin'),
        made_date, activity
    FROM production_units
    WHERE trimmed(style) != ''
)
GROUP BY ALL
