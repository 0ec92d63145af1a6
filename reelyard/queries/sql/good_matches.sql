-- The matches that reach the movies table.
-- uses: match_sources, release_date_conflicts
SELECT * FROM match_sources ANTI JOIN release_date_conflicts USING (row_id_kaggle)
