-- uses: minutes_checks
SELECT format_name, count(*) FILTER (fits) AS matched_count, count(*) FILTER (NOT fits) AS unmatched_count
FROM (VALUES ('strict'), ('loose')) AS formats(format_name) LEFT JOIN minutes_checks USING (format_name)
GROUP BY format_name
