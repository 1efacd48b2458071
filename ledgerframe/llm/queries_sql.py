"""DuckDB reference queries for testing the parts of the corpus queries expressible in SQL."""

# Each page's host, path and longest matching rule. Unmatched pages fall back to the template tree.
URL_RULE_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id, split_part(split_part(
               if(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS place
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(place, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           place[length(split_part(place, '/', 1)) + 1:] AS path
    FROM located
)
SELECT p.page_id, p.host, p.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       arg_max(r.verdict, length(r.host || r.path)) AS rule_verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY p.page_id, p.host, p.path
"""
