-- Each attribute with its unified name and its place among the record's names for that, 1 being the winner.
-- uses: attributes
WITH rules(target, names) AS (
    VALUES
        ('Composer(s)', ['Theme music composer', 'Music by']),
        ('Country', ['Country of origin']),
        ('Director', ['Directed by']),
        ('Distributor', ['Distributed by']),
        ('Editor(s)', ['Edited by']),
        ('Producer(s)', ['Producer', 'Produced by']),
        ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
        ('Release date', ['Released', 'Release Date', 'Original release']),
        ('Running time', ['Length']),
        ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by'])
),
synonyms AS (SELECT target, unnest(names) AS attribute, generate_subscripts(names, 1) AS precedence FROM rules)
SELECT
    attributes.*,
    coalesce(target, attribute) AS unified,
    row_number() OVER (PARTITION BY row_id, coalesce(target, attribute) ORDER BY precedence NULLS LAST) AS place
FROM attributes LEFT JOIN synonyms USING (attribute)
