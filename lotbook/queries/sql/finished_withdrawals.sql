-- The n-th unit asked for is served unless it pushes the item's deficit to a new high.
WITH asked AS (
    SELECT 'Teardown' AS kind, row_no, input_item AS item,
        unnest(generate_series(1, qty)) AS unit_no, rework_date AS day, 1 AS phase
    FROM rework_orders
    UNION ALL
    SELECT 'Sale', row_no, item, unnest(generate_series(1, floor(qty)::BIGINT)), sales_date, 3
    FROM unpivot_sales
    WHERE subcategory IS DISTINCT FROM 'Sticker'
), made AS (
    SELECT item, batch_id, made_date AS day, IF(activity = 'Production', 0, 2) AS phase,
        row_number() OVER (PARTITION BY item ORDER BY batch_id) AS place
    FROM production_units
), deficits AS (
    SELECT * EXCLUDE (batch_id, place), row_number() OVER in_turn AS turn,
        sum(IF(kind IS NULL, -1, 1)) OVER in_turn AS deficit
    FROM (SELECT * FROM asked UNION ALL BY NAME SELECT * FROM made)
    WINDOW in_turn AS (PARTITION BY item ORDER BY day, phase, row_no, unit_no, batch_id)
    QUALIFY kind IS NOT NULL
), outcomes AS (
    SELECT *, deficit <= greatest(0, max(deficit) OVER (
        PARTITION BY item ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS is_served
    FROM deficits
), places AS (
    SELECT *,
        IF(is_served, count_if(is_served) OVER (PARTITION BY item ORDER BY turn), NULL) AS place
    FROM outcomes
)
SELECT kind, row_no, item, unit_no, places.day AS taken_date, batch_id
FROM places
LEFT JOIN made USING (item, place)
