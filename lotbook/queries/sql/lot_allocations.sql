-- Walks through each item's days. A turn is one day's production, rebuilds or sales of the item.
-- After each turn the walk holds a marker row, the stock left or due back, and that turn's draws.
-- Scope 'resale' repeats the walk for sales alone.
WITH RECURSIVE demand AS (
    SELECT 'all' AS scope, component AS item, batch_id AS ref_id, qty::DECIMAL(18, 4) AS qty,
        made_date + to_hours(IF(activity = 'Production', 1, 2)) AS moment,
        taken_date + to_hours(2) AS back_at
    FROM component_demand
    LEFT JOIN (SELECT batch_id, taken_date FROM finished_withdrawals WHERE kind = 'Teardown')
        USING (batch_id)
    UNION ALL
    SELECT unnest(['all', 'resale']), item, row_no, qty, sales_date + to_hours(3), NULL
    FROM unpivot_sales
    WHERE subcategory = 'Sticker' AND qty > 0
), draws AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY scope, item) AS queue,
        dense_rank() OVER (PARTITION BY scope, item ORDER BY moment) AS turn,
        sum(qty) OVER (PARTITION BY scope, item, moment ORDER BY ref_id) AS upto
    FROM demand
), turns AS MATERIALIZED (
    SELECT queue, turn, scope, item, moment, sum(qty) AS asked FROM draws GROUP BY ALL
), arrivals AS MATERIALIZED (
    SELECT queue, turn, purchase_id, qty
    FROM (
        SELECT *, unnest(['all', 'resale']) AS scope
        FROM clean_purchases
        WHERE status = 'Active' AND qty > 0
    ) AS lots
    ASOF JOIN turns
        ON lots.scope = turns.scope AND lots.item = turns.item
        AND purchase_date::TIMESTAMP <= moment
), walk (queue, turn, purchase_id, qty, on_hand_at, ref_id) AS (
    SELECT DISTINCT queue, 0::BIGINT, NULL::BIGINT, 0::DECIMAL(38, 4), NULL::TIMESTAMP, NULL::BIGINT
    FROM turns
    UNION ALL (
        WITH due AS MATERIALIZED (
            SELECT turns.*, purchase_id, qty, on_hand_at
            FROM walk
            JOIN turns ON turns.queue = walk.queue AND turns.turn = walk.turn + 1
        ), shelf AS MATERIALIZED (
            SELECT queue, turn, moment, asked, purchase_id, sum(qty) AS held,
                sum(sum(qty)) OVER (PARTITION BY queue ORDER BY purchase_id) AS reach
            FROM (
                SELECT queue, turn, moment, asked, purchase_id, qty
                FROM due
                WHERE on_hand_at <= moment
                UNION ALL
                SELECT queue, turn, moment, asked, arrivals.purchase_id, arrivals.qty
                FROM due
                JOIN arrivals USING (queue, turn)
                WHERE due.purchase_id IS NULL
            )
            GROUP BY queue, turn, moment, asked, purchase_id
        )
        SELECT queue, turn, purchase_id, qty, on_hand_at, NULL
        FROM due
        WHERE purchase_id IS NULL OR on_hand_at > moment
        UNION ALL
        SELECT queue, turn, purchase_id, least(held, reach - asked), moment, NULL
        FROM shelf
        WHERE reach > asked
        UNION ALL
        SELECT queue, turn, purchase_id, least(reach, upto) - greatest(reach - held, upto - qty),
            back_at, ref_id
        FROM shelf
        JOIN draws USING (queue, turn)
        WHERE least(reach, upto) > greatest(reach - held, upto - qty)
    )
)
SELECT scope, hour(moment) = 3 AS is_sale, ref_id, purchase_id, turns.item,
    moment::DATE AS drawn_on, on_hand_at::DATE AS returned_on, walk.qty::DECIMAL(18, 4) AS qty, cost
FROM walk
JOIN turns USING (queue, turn)
JOIN clean_purchases USING (purchase_id)
WHERE ref_id IS NOT NULL
