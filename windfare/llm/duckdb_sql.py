"""Reference DuckDB SQL that defines the expected results of two queries over the same tables."""

from __future__ import annotations

import re

from windfare.llm.license_texts import NOTICES, ALL_RIGHTS_RESERVED

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages),
judged AS (SELECT *, if(payload_bytes >= 1000 AND page_id < last_page, last_page, NULL) AS refers_to FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
"""

_SHORTEST_FORMS = ", ".join(
    f"('{name}', '{re.sub(r' ?\[\[.*?\]\]', '', text).lower()}')"
    for name, texts in NOTICES.items()
    for text in texts
)

# Only valid when notices appear verbatim; the license scan also detects other variants and layouts.
DOCUMENT_LICENSES = f"""
WITH found AS (
    SELECT doc_id, coalesce(list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)), []) AS names
    FROM (SELECT doc_id, lower(text) AS text FROM documents)
    LEFT JOIN (VALUES {_SHORTEST_FORMS}) AS templates(name, wording) ON contains(text, wording)
    GROUP BY doc_id)
SELECT doc_id, list_filter(names, lambda name: len(names) = 1 OR name <> '{ALL_RIGHTS_RESERVED}') AS licenses FROM found
"""
