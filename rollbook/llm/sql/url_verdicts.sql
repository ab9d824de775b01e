WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages),
by_site AS (
    SELECT page_id, r.host || r.path AS rule, verdict
    FROM places p JOIN rules r
        ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1),
by_keyword AS (
    SELECT page_id, '*^' || first(word ORDER BY length(word) DESC, word DESC) || '^*' AS keyword_rule
    FROM (SELECT page_id, unnest(regexp_extract_all(host, '[a-z0-9]+')) AS word FROM places)
    ANTI JOIN by_site USING (page_id)
    WHERE word IN ('adult', 'bets', 'betting', 'casino', 'porn', 'spam', 'xxx')
    GROUP BY page_id)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN keyword_rule IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
    keyword_rule
FROM places LEFT JOIN by_site USING (page_id) LEFT JOIN by_keyword USING (page_id)
