"""Shared pieces of the DuckDB reference SQL."""

# Current events: per eventId the stored row with the greatest generation.
CURRENT_EVENTS_SQL = """
SELECT eventId, eventTime, processTime, resourceId, coalesce(userId, useId) AS userId,
       countryCode, duration, itemPrice, generation
FROM usage_events
QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY generation DESC) = 1
"""

# Entries of the latest category feed fetch.
LATEST_FEED_SQL = """
SELECT e.id AS id, e.name AS name
FROM (SELECT unnest(content) AS e
      FROM (SELECT content FROM category_feed ORDER BY fetched_at DESC LIMIT 1))
"""

# Category id normalised to three digits: '0' after every dot followed by a digit.
NORMALIZED_ID_SQL = "regexp_replace(id, '\\.([0-9])', '.0\\1', 'g')"

# One name per normalised id: the first listed.
CATEGORY_NAMES_SQL = f"""
SELECT {NORMALIZED_ID_SQL} AS categoryId, arg_min(name, pos) AS categoryName
FROM (SELECT e.id AS id, e.name AS name, pos
      FROM (SELECT unnest(content) AS e, unnest(range(len(content))) AS pos
            FROM (SELECT content FROM category_feed ORDER BY fetched_at DESC LIMIT 1)))
WHERE id IS NOT NULL GROUP BY 1
"""

# Final UTC offset of eventTime; a final Z is +00:00.
OFFSET_SQL = ("CASE WHEN eventTime LIKE '%Z' THEN '+00:00' "
              "WHEN regexp_matches(eventTime, '[+-][0-9]{2}:[0-9]{2}$') THEN right(eventTime, 6) END")


def with_current(body: str) -> str:
    """Prefix a query over ``cur`` with the current-events CTE."""
    return f"WITH cur AS ({CURRENT_EVENTS_SQL})\n{body}"
