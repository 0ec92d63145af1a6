-- The formats and the first amount of each version of each money text.
-- White space is made plain, and a "!" before " million" or " billion" stands in for looking ahead.
-- uses: money_texts
WITH prepared AS (
    SELECT
        row_id,
        attribute,
        version,
        lower(regexp_replace(replace(money, '!', '?'), '[\s\x0b\x85\pZ]', ' ', 'g')) AS plain,
        regexp_replace(plain, ' [mb]illion', '!\0', 'g') AS marked
    FROM money_texts UNPIVOT (money FOR version IN (written, collapsed, uncited))
),
found AS (
    SELECT *, regexp_extract(
        marked,
        '\$ *(?:(\d+\.?\d*)[ !]*([mb])illi?on|(\d{1,3}(?:[,.]\d{3})+)(?:[^!]|$))',
        ['number', 'unit', 'digits']
    ) AS amount
    FROM prepared
)
SELECT
    row_id,
    attribute,
    version,
    regexp_matches(plain, '\$\d+\.?\d* *[mb]illion') AS narrow_words,
    regexp_matches(plain, '\$\d{1,3}(?:,\d{3})+') AS narrow_groups,
    regexp_matches(plain, '\$ *\d+\.?\d* *[mb]illi?on') AS wide_words,
    regexp_matches(marked, '\$ *\d{1,3}(?:[,.]\d{3})+(?:[^!]|$)') AS wide_groups,
    CASE amount.unit
        WHEN 'm' THEN try_cast(amount.number AS DOUBLE) * 1e6
        WHEN 'b' THEN try_cast(amount.number AS DOUBLE) * 1e9
        ELSE try_cast(replace(amount.digits, ',', '') AS DOUBLE)
    END AS dollars
FROM found
