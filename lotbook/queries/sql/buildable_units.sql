-- The units of each made item that its scarcest component allows.
WITH products AS (
    SELECT * FROM item_dimension WHERE stock_kind = 'made'
), needs AS (
    SELECT item, component, count(*) AS need
    FROM (
        SELECT item, component FROM products JOIN unpivot_bom USING (subcategory)
        UNION ALL
        SELECT item, trimmed(style) || IF(trimmed(subcategory) ILIKE 'card%', '-CSto', '-Prin')
        FROM products
        WHERE trimmed(style) != ''
    )
    GROUP BY ALL
), limits AS (
    SELECT n.item, component, floor(greatest(coalesce(qty, 0), 0) / need)::BIGINT AS allowed
    FROM needs AS n
    LEFT JOIN stock_per_item AS s ON s.item = component
)
SELECT item, count(component) AS components, min(allowed) AS buildable,
    first(component ORDER BY allowed, component) AS limiting_component
FROM products
LEFT JOIN limits USING (item)
GROUP BY ALL
