-- uses: rating_lines
SELECT * EXCLUDE (well_formed) FROM rating_lines WHERE well_formed
