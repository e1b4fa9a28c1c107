"""Store and download queries stated a second time, in DuckDB SQL over the raw tables. Tests compare the two."""

OBJECT_AUDIT = """
SELECT object_key, size,
       CASE WHEN coalesce(recorded_md5, '') = '' OR coalesce(recorded_length, '') = '' THEN 'no_metadata'
            WHEN recorded_length <> size::VARCHAR THEN 'size_mismatch'
            WHEN contains(etag, '-') THEN 'multipart'
            WHEN trim(etag, '"') <> recorded_md5 THEN 'md5_mismatch'
            ELSE 'ok' END AS verdict
FROM (
    SELECT *, list_filter(metadata, lambda e: lower(e.name) = 'source_md5')[-1].value AS recorded_md5,
              list_filter(metadata, lambda e: lower(e.name) = 'source_length')[-1].value AS recorded_length
    FROM stored_objects
)
"""

FOLDER_USAGE = """
WITH placed AS (
    SELECT left(object_key, cut) AS folder, *
    FROM (SELECT *, unnest(range(length(object_key) + 1)) AS cut FROM stored_objects)
    WHERE cut = 0 OR object_key[cut] = '/'
)
SELECT folder, count(*) AS object_count, sum(size)::BIGINT AS total_bytes,
       sum(if(nth > 1, size, 0))::BIGINT AS duplicate_bytes, max(stored_at) AS last_stored_at
FROM (SELECT *, row_number() OVER (PARTITION BY folder, etag ORDER BY size DESC) AS nth FROM placed)
GROUP BY folder
"""

RETRIED_FETCHES = """
WITH tried AS (
    SELECT url, min(attempt) FILTER (attempt BETWEEN 1 AND 5 AND status < 400) AS success FROM url_fetches GROUP BY url
)
SELECT t.url, success IS NOT NULL AS ok, coalesce(success, 5)::INTEGER AS tries, f.status,
       (2 ** coalesce(success - 1, 5) - 1)::INTEGER AS wait_seconds,
       CASE WHEN success IS NOT NULL THEN coalesce(octet_length(f.content), 0) END AS size
FROM tried t LEFT JOIN url_fetches f ON f.url = t.url AND f.attempt = coalesce(success, 5)
"""

HOST_RELIABILITY = f"""
SELECT lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 2)) AS host,
       count(*) FILTER (ok AND tries = 1) AS first_try, count(*) FILTER (ok AND tries > 1) AS recovered,
       count(*) FILTER (NOT ok) AS failed, sum(wait_seconds)::BIGINT AS wait_seconds
FROM ({RETRIED_FETCHES}) GROUP BY host
"""

BODY_FINGERPRINTS = """
SELECT url, attempt, md5(body) AS md5_hex, to_base64(unhex(md5(body))) AS md5_base64, octet_length(body) AS size
FROM (SELECT *, coalesce(content, ''::BLOB) AS body FROM url_fetches WHERE status < 400)
"""

REDIRECT_TARGETS = """
WITH RECURSIVE redirects AS (
    SELECT url, redirect_to FROM url_probes WHERE redirect_to IS NOT NULL
), walk AS (
    SELECT url, redirect_to AS reached, 1 AS steps FROM redirects
    UNION ALL
    SELECT w.url, r.redirect_to, steps + 1 FROM walk w JOIN redirects r ON r.url = w.reached WHERE steps <= 30
)
SELECT url, max(steps) <= 30 AS resolved, CASE WHEN max(steps) <= 30 THEN arg_max(reached, steps) END AS final_url,
       CASE WHEN max(steps) <= 30 THEN max(steps) END AS hops
FROM walk GROUP BY url
"""
