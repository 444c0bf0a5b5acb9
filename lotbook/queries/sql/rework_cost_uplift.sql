-- Cost added per kind of rework.
SELECT input_item, output_item, count(*) AS units, sum(i.cost)::DECIMAL(18, 4) AS input_cost,
    sum(o.cost)::DECIMAL(18, 4) AS output_cost, sum(o.cost - i.cost)::DECIMAL(18, 4) AS uplift,
    count(*) FILTER (o.status = 'Exhausted') AS sold,
    count(*) FILTER (o.status = 'Cannibalized') AS reworked_again
FROM rework_ledger
JOIN production_lots AS i ON i.batch_id = input_batch_id
JOIN production_lots AS o ON o.batch_id = output_batch_id
GROUP BY ALL
