-- Every item cell of the count sheet, as typed.
-- The entry time is unpivoted too, so that a sheet without item columns has something to unpivot.
SELECT row_no, item, cell
FROM count_sheet UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (
    row_no, count_date, inventory_activity, notes, other_cells
))))
WHERE item != 'entry_time'
UNION ALL
SELECT row_no, unnest(other_cells, recursive := true) FROM count_sheet
