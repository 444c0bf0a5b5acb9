-- Shortest paths along past reworks.
WITH RECURSIVE links AS (
    SELECT DISTINCT input_item, output_item FROM rework_orders WHERE input_item != output_item
), paths (from_item, to_item, hops) USING KEY (from_item, to_item) AS (
    SELECT input_item, output_item, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.from_item, output_item, p.hops + 1
    FROM paths AS p
    JOIN links ON input_item = p.to_item AND output_item != p.from_item
    ANTI JOIN recurring.paths AS known
        ON known.from_item = p.from_item AND known.to_item = output_item
)
SELECT * FROM paths
