-- Each event change once, and whether its payload is one JSON object or array. DuckDB accepts
-- trailing commas, NaN and Infinity, so these are looked for outside the strings.
SELECT DISTINCT *, left(ltrim(payload, E' \t\n\r'), 1) AS opener,
    opener IN ('{', '[') AND json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) AS is_json
FROM event_changes
