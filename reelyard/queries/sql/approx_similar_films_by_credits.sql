-- Every pair with a person in common is counted, which is affordable at the size of a test.
-- uses: clean_infobox_films
WITH credited AS (
    SELECT DISTINCT
        row_id,
        trim(unnest(list_concat(director, writers, producers, starring, composers, cinematography, editors)), ' ')
            AS person
    FROM clean_infobox_films
),
teams AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS people
    FROM credited
    WHERE person != '' AND NOT starts_with(person, '(')
    QUALIFY people >= 3
)
SELECT
    a.row_id AS row_id_a,
    b.row_id AS row_id_b,
    count(*)::INT AS shared_people,
    count(*) / (max(a.people) + max(b.people) - count(*)) AS similarity
FROM teams AS a JOIN teams AS b ON a.person = b.person AND a.row_id < b.row_id
GROUP BY a.row_id, b.row_id
HAVING similarity >= 0.5
