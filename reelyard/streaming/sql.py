"""DuckDB reference queries for each streaming job's expected result after all input has arrived."""

from reelyard.maintenance.sql import LATEST_READINGS
from reelyard.plans.sql import (
    GENRE_ITEMS,
    GENRE_PERIOD_COUNTS,
    IS_ACCLAIMED,
    PERIOD_TITLE_COUNTS,
    TOP_GENRES_BY_DECADE,
)
from reelyard.sources.sql import LOAD_TITLES, PARSED_RATINGS, PARSED_TITLES

_READINGS = "(SELECT DISTINCT * FROM rating_updates)"
_IN_ORDER = "(PARTITION BY tconst ORDER BY updated_at, update_id)"

STREAM_GENRE_GROWTH = f"""
WITH titles AS ({LOAD_TITLES})
SELECT genre, (row_number() OVER (ORDER BY sum(growth) DESC, genre))::INTEGER AS rank,
       sum(base_count)::BIGINT AS base_count, sum(target_count)::BIGINT AS target_count,
       sum(growth)::BIGINT AS growth
FROM ({GENRE_PERIOD_COUNTS}) GROUP BY genre
"""

STREAM_PROLIFIC_CREW = PERIOD_TITLE_COUNTS

STREAM_TOP_GENRES_BY_DECADE = f"""
WITH standing AS (
    SELECT tconst, average_rating, num_votes FROM {LATEST_READINGS}
    UNION ALL SELECT * FROM ratings ANTI JOIN rating_updates USING (tconst))
SELECT * FROM (WITH ratings AS (SELECT * FROM standing) {TOP_GENRES_BY_DECADE})
"""

STREAM_DAILY_GENRE_ACTIVITY = f"""
SELECT updated_at::DATE AS activity_date, genre, count(*) AS readings,
       count(DISTINCT tconst) AS title_count, avg(average_rating) AS mean_rating
FROM {_READINGS} JOIN (SELECT DISTINCT tconst, genre FROM {GENRE_ITEMS}) USING (tconst)
GROUP BY ALL
"""

STREAM_ACCLAIM_ALERTS = f"""
SELECT update_id, tconst, updated_at, if(acclaimed, 'entered', 'left') AS direction,
       average_rating, num_votes
FROM (SELECT *, {IS_ACCLAIMED} AS acclaimed FROM {_READINGS})
QUALIFY acclaimed <> lag(acclaimed, 1, false) OVER {_IN_ORDER}
"""

STREAM_RATING_BURSTS = f"""
WITH gaps AS (
    SELECT *, updated_at > lag(updated_at) OVER {_IN_ORDER} + INTERVAL 30 MINUTE AS opens
    FROM {_READINGS}),
runs AS (SELECT *, count(*) FILTER (opens) OVER {_IN_ORDER} AS run FROM gaps)
SELECT tconst, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS readings,
       first(average_rating ORDER BY updated_at, update_id) AS first_rating,
       last(average_rating ORDER BY updated_at, update_id) AS last_rating,
       last(num_votes ORDER BY updated_at, update_id)::BIGINT
       - first(num_votes ORDER BY updated_at, update_id) AS vote_change
FROM runs GROUP BY tconst, run HAVING count(*) >= 3
"""

STREAM_TITLE_RATING_JOIN = f"""
SELECT t.line_id AS title_line_id, r.line_id AS rating_line_id, tconst, primary_title, start_year,
       average_rating, num_votes
FROM {PARSED_TITLES} t JOIN {PARSED_RATINGS} r USING (tconst)
WHERE t.fault IS NULL AND r.fault IS NULL
"""
