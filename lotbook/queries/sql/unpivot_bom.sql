-- One row per filled slot of the bill of materials.
SELECT row_no, slot, subcategory, trimmed(entry) AS component
FROM bill_of_materials
    UNPIVOT (entry FOR slot IN (backboard_size, plastic_sleeve_size, matting_size, frame_size))
WHERE subcategory IS NOT NULL AND component != ''
