"""Brute-force DuckDB reference queries that the tests compare against the exact search results."""

from zonelytics.models.sql import STAGE_VENUES_SQL, ZONE_PROFILE_TEXT_SQL
from zonelytics.retrieval.grounding import PROMPT_TEMPLATE

_INSTRUCTION = PROMPT_TEMPLATE.partition("\n\n")[0]

RANKED_ZONE_DOCUMENTS_SQL = """
SELECT *, (row_number() OVER (PARTITION BY question_id ORDER BY gap, zone_id))::INT AS hit_rank
FROM (
    SELECT q.* EXCLUDE (embedding), d.* EXCLUDE (embedding), list_sum(list_transform(
               list_zip(q.embedding, d.embedding), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2)) AS gap
    FROM zone_questions AS q JOIN zone_documents AS d ON q.embedding IS NOT NULL
)
"""

SEARCH_ZONE_DOCUMENTS_SQL = f"""
SELECT question_id, hit_rank, zone_id, zone_name, borough, round(gap, 3) AS distance, left(document, 160) AS preview
FROM ({RANKED_ZONE_DOCUMENTS_SQL}) WHERE hit_rank <= coalesce(n_results, 8)
"""

BUILD_CHAT_PROMPTS_SQL = rf"""
SELECT *, '{_INSTRUCTION}' || E'\n\nContext:\n' || context || E'\n\nQuestion: ' || question AS prompt
FROM (
    SELECT question_id, trim(question, E' \t\r\n') AS question,
           string_agg(document, E'\n\n' ORDER BY hit_rank) AS context
    FROM ({RANKED_ZONE_DOCUMENTS_SQL}) WHERE hit_rank <= 6 GROUP BY 1, 2
)
WHERE lower(question) NOT IN ('', 'quit', 'exit')
"""

FIRST_ZONE_PROFILES_SQL = f"""
FROM ({ZONE_PROFILE_TEXT_SQL}) QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY document) = 1
"""

# Expected contents of the two refreshed stores, excluding embeddings, which can't be computed in SQL.
REFRESHED_ZONE_TEXTS_SQL = f"""
WITH profiles AS ({FIRST_ZONE_PROFILES_SQL})
SELECT zone_id::VARCHAR AS id, document, zone_name, borough,
       if(zone_id IN (SELECT zone_id FROM zone_documents), 'updated', 'inserted') AS outcome
FROM profiles
UNION ALL
SELECT zone_id::VARCHAR, document, zone_name, borough, 'kept' FROM zone_documents ANTI JOIN profiles USING (zone_id)
"""

REFRESHED_VENUE_TEXTS_SQL = f"""
SELECT coalesce(venue_id, stored.fsq_place_id) AS fsq_place_id,
       if(venue_id IS NULL, 'deleted', if(stored.fsq_place_id IS NULL, 'inserted', 'updated')) AS outcome,
       if(venue_id IS NULL, NULL, concat_ws(', ', venue_name, category_labels[1], locality)) AS document
FROM ({STAGE_VENUES_SQL}) FULL JOIN venue_documents AS stored ON venue_id = stored.fsq_place_id
"""
