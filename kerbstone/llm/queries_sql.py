"""DuckDB equivalents of the jobs in `kerbstone.llm.queries` that can be expressed in SQL."""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original > page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN original > page_id THEN original END AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
