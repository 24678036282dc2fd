-- uses: case_cells
SELECT * FROM case_cells WHERE diagnosis IS NOT NULL
