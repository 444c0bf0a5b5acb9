-- Rework rows that break the rules of the entry form.
SELECT *
FROM (
    SELECT row_no,
        unnest([
            IF(i.item IS NULL, 'unknown_input', NULL),
            IF(o.item IS NULL, 'unknown_output', NULL),
            IF(i.item = o.item, 'same_item', NULL),
            IF(i.item != o.item AND i.style IS DISTINCT FROM o.style, 'other_style', NULL),
            IF(i.item != o.item AND i.category IS DISTINCT FROM o.category, 'other_category', NULL)
        ]) AS problem,
        input_item, output_item
    FROM rework_log
    LEFT JOIN item_dimension AS i ON i.item = input_item
    LEFT JOIN item_dimension AS o ON o.item = output_item
)
WHERE problem IS NOT NULL
