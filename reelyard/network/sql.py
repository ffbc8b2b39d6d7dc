"""Brute-force DuckDB reference queries for testing the network jobs that SQL can express."""

from reelyard.plans.sql import BEST_RATINGS, CREDITS, MENTIONS

_LINKS = f"""
    SELECT DISTINCT x.nconst AS a, y.nconst AS b FROM {CREDITS} x JOIN {CREDITS} y USING (tconst)"""

COLLABORATION_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
labels(nconst, group_id) USING KEY (nconst) AS (
    SELECT a, min(b) FROM links GROUP BY a
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed JOIN links ON a = changed.nconst
    JOIN recurring.labels held ON held.nconst = b
    WHERE changed.group_id < held.group_id GROUP BY b)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

COLLABORATION_DISTANCE = f"""
WITH RECURSIVE links AS MATERIALIZED ({_LINKS}),
origin AS (SELECT nconst FROM {CREDITS} GROUP BY nconst ORDER BY count(*) DESC, nconst LIMIT 1),
reached(nconst, distance) USING KEY (nconst) AS (
    SELECT nconst, 0 FROM origin
    UNION ALL
    SELECT DISTINCT b, distance + 1 FROM reached JOIN links ON a = nconst
    WHERE b NOT IN (SELECT nconst FROM recurring.reached))
SELECT nconst, (SELECT nconst FROM origin) AS origin_id, distance
FROM (SELECT DISTINCT nconst FROM {CREDITS}) LEFT JOIN reached USING (nconst)
"""

DIRECTOR_WRITER_PAIRS = f"""
WITH credits AS (SELECT DISTINCT * FROM {MENTIONS})
SELECT d.nconst AS director_id, w.nconst AS writer_id, count(*) AS title_count,
       avg(average_rating) AS rating
FROM credits d JOIN credits w USING (tconst) LEFT JOIN {BEST_RATINGS} USING (tconst)
WHERE d.role = 'director' AND w.role = 'writer' AND d.nconst <> w.nconst
GROUP BY ALL HAVING count(*) >= 3
"""

SIMILAR_FILMOGRAPHIES = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY nconst) AS n FROM {CREDITS} QUALIFY n >= 5)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_titles,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst, a.n, b.n HAVING similarity >= 0.5
"""
