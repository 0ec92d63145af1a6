-- uses: reconciled
WITH different AS (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (row_id_kaggle))]) AS '\0' FROM reconciled
)
SELECT name AS column_name, value = 1 AS is_constant FROM (UNPIVOT different ON COLUMNS(*))
