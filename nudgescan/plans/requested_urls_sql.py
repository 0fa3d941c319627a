"""DuckDB reference SQL for the redirect and fetch queries, over views named after the tables."""

_LATEST_RESPONSES = """
SELECT *, if(status IN (301, 302, 303, 307, 308), redirect_url, NULL) AS target
FROM page_responses
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
"""

REDIRECT_OUTCOMES = f"""
WITH RECURSIVE latest AS MATERIALIZED ({_LATEST_RESPONSES}),
steps AS (
    SELECT url AS origin, url, 0 AS hops FROM latest
    UNION ALL
    SELECT origin, target, hops + 1 FROM steps JOIN latest USING (url)
    WHERE target IS NOT NULL AND hops < 30
),
ends AS (SELECT origin, max_by(url, hops) AS url, max(hops) AS hops FROM steps GROUP BY origin)
SELECT origin AS url,
       CASE WHEN target IS NOT NULL THEN 'too_many_redirects'
            WHEN response_id IS NULL THEN 'dead_end' ELSE 'resolved' END AS outcome,
       hops,
       if(target IS NULL, ends.url, NULL) AS final_url,
       if(target IS NULL, response_id, NULL) AS response_id
FROM ends LEFT JOIN latest USING (url)
"""

FETCHED_PAGES = f"""
SELECT request_id, url, if(error IS NULL, status, NULL) AS status,
       if(error IS NULL, content, NULL) AS content, error
FROM (
    SELECT request_id, requests.url, status, content,
           CASE WHEN NOT regexp_matches(coalesce(requests.url, ''), '^[hH][tT][tT][pP][sS]?://')
                    THEN 'invalid_url'
                WHEN outcome = 'too_many_redirects' THEN outcome
                WHEN status IS NULL THEN coalesce(transport_error, 'unreachable') END AS error
    FROM (SELECT DISTINCT request_id, url FROM page_requests) AS requests
    LEFT JOIN ({REDIRECT_OUTCOMES}) USING (url)
    LEFT JOIN (SELECT * EXCLUDE url FROM ({_LATEST_RESPONSES})) USING (response_id)
)
"""
