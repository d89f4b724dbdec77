-- uses: target_cells as cells, inferred_types
SELECT * FROM inferred_types
