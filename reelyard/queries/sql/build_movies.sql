-- uses: reconciled
SELECT * EXCLUDE (row_id_kaggle, video) FROM reconciled
