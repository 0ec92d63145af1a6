-- uses: rating_value_counts
SELECT * FROM rating_value_counts
