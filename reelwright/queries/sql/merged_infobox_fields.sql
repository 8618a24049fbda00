-- uses: standard_cells
SELECT pos, field, cell_text AS field_value FROM standard_cells
