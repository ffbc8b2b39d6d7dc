"""DuckDB reference queries that give the expected contents of each maintained table in tests."""

from reelyard.plans.sql import (
    BEST_RATINGS,
    GENRE_DECADE_TOTALS,
    HEADLINE_ANALYSES,
    MENTIONS,
)
from reelyard.sources.schemas import CREW, PEOPLE, RATINGS, TITLES, TableLayout
from reelyard.sources.sql import (
    PARSED_CREW,
    PARSED_PEOPLE,
    PARSED_RATINGS,
    PARSED_TITLES,
)

_LATEST_DELIVERED_TEMPLATE = """
    SELECT * EXCLUDE (source, line_id, file_name, line, fault) FROM {} WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY line_id DESC) = 1"""

LATEST_READINGS = """(
    SELECT tconst, average_rating, num_votes, updated_at, update_id FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY updated_at DESC, update_id DESC) = 1)"""

MERGE_TITLE_DELIVERY = f"""
WITH delivered AS ({_LATEST_DELIVERED_TEMPLATE.format(PARSED_TITLES)})
SELECT *, 'kept' AS outcome FROM titles ANTI JOIN delivered USING (tconst)
UNION ALL
SELECT *, if(tconst IN (SELECT tconst FROM titles), 'replaced', 'inserted') FROM delivered
"""

CREDIT_CHANGES = f"""
WITH delivered AS (SELECT * FROM ({_LATEST_DELIVERED_TEMPLATE.format(PARSED_CREW)}) WHERE tconst <> 'tconst'),
earlier AS (SELECT * FROM {MENTIONS} SEMI JOIN delivered USING (tconst)),
later AS (SELECT tconst, 'director' AS role, unnest(directors) AS nconst FROM delivered
          UNION ALL SELECT tconst, 'writer', unnest(writers) FROM delivered)
SELECT *, 'added' AS change_type FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
"""

UPSERT_RATINGS = f"""
SELECT * FROM {LATEST_READINGS}
UNION ALL SELECT *, NULL, NULL FROM {BEST_RATINGS} ANTI JOIN rating_updates USING (tconst)
"""

REFRESH_GENRE_RATINGS = f"""
WITH delivered AS ({_LATEST_DELIVERED_TEMPLATE.format(PARSED_RATINGS)}),
refreshed AS (SELECT * FROM delivered
              UNION ALL SELECT * FROM ratings ANTI JOIN delivered USING (tconst)),
earlier AS ({GENRE_DECADE_TOTALS}),
later AS (WITH ratings AS (SELECT * FROM refreshed) {GENRE_DECADE_TOTALS})
SELECT decade, genre, later.entries, later.total_votes, later.rating,
       earlier.rating AS previous_rating
FROM later LEFT JOIN earlier USING (decade, genre)
"""


def _build_upsert_sql(layout: TableLayout, parsed_sql: str) -> str:
    return f"""
    WITH delivered AS (
        SELECT {", ".join(layout.columns)} FROM {parsed_sql} WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY {layout.key} ORDER BY line_id DESC) = 1)
    SELECT * FROM delivered
    UNION ALL SELECT * FROM {layout.name} ANTI JOIN delivered USING ({layout.key})"""


def _build_most_complete_rows_sql(layout: TableLayout) -> str:
    null_count = " + ".join(f"({name} IS NULL)::INTEGER" for name in layout.columns)
    tiebreakers = ", ".join(f"{name} NULLS FIRST" for name in layout.columns)
    return f"""(
    SELECT * FROM {layout.name}
    QUALIFY row_number() OVER (PARTITION BY {layout.key} ORDER BY {null_count}, {tiebreakers}) = 1)"""


def _build_distinct_items_sql(column: str, condition: str = "true") -> str:
    is_first = f"list_position({column}, item) = place"
    return f"list_filter({column}, lambda item, place: {is_first} AND {condition}) AS {column}"


_METRICS = f"""{HEADLINE_ANALYSES}
UNION ALL SELECT 'titles', NULL, NULL, NULL, count(*) FROM titles
UNION ALL SELECT 'ratings', NULL, NULL, NULL, count(*) FROM ratings
UNION ALL SELECT 'crew', NULL, NULL, NULL, count(*) FROM crew
UNION ALL SELECT 'people', NULL, NULL, NULL, count(*) FROM people"""

PUBLISH_CATALOG_VERSION = f"""
WITH new_titles AS ({_build_upsert_sql(TITLES, PARSED_TITLES)}),
new_ratings AS ({_build_upsert_sql(RATINGS, PARSED_RATINGS)}),
new_crew AS ({_build_upsert_sql(CREW, PARSED_CREW)}),
new_people AS ({_build_upsert_sql(PEOPLE, PARSED_PEOPLE)}),
earlier AS ({_METRICS}),
later AS (WITH titles AS (FROM new_titles), ratings AS (FROM new_ratings), crew AS (FROM new_crew),
               people AS (FROM new_people) {_METRICS})
SELECT coalesce(l.analysis, e.analysis) AS analysis, coalesce(l.decade, e.decade) AS decade,
       coalesce(l.rank, e.rank) AS rank, l.label, l.value,
       e.label AS previous_label, e.value AS previous_value
FROM later l FULL JOIN earlier e ON l.analysis = e.analysis
     AND l.decade IS NOT DISTINCT FROM e.decade AND l.rank IS NOT DISTINCT FROM e.rank
"""

CLEAN_CATALOG = f"""
WITH credits AS (SELECT DISTINCT * FROM {MENTIONS} SEMI JOIN people USING (nconst)),
lists AS (SELECT tconst, list(nconst ORDER BY nconst) FILTER (role = 'director') AS directors,
                 list(nconst ORDER BY nconst) FILTER (role = 'writer') AS writers
          FROM credits GROUP BY tconst),
known AS (SELECT nconst, list(tconst) AS known_ids
          FROM (SELECT nconst, unnest(known_for_titles) AS tconst FROM people)
          SEMI JOIN titles USING (tconst) GROUP BY nconst)
SELECT 'titles' AS source, tconst AS record_id,
       * EXCLUDE (tconst) REPLACE ({_build_distinct_items_sql("genres")})
FROM {_build_most_complete_rows_sql(TITLES)}
UNION ALL BY NAME
SELECT 'ratings' AS source, tconst AS record_id, average_rating, num_votes
FROM {BEST_RATINGS} SEMI JOIN titles USING (tconst)
UNION ALL BY NAME
SELECT 'crew' AS source, tconst AS record_id,
       coalesce(directors, []) AS directors, coalesce(writers, []) AS writers
FROM (SELECT tconst FROM crew INTERSECT SELECT tconst FROM titles) LEFT JOIN lists USING (tconst)
UNION ALL BY NAME
SELECT 'people' AS source, nconst AS record_id, primary_name, birth_year, death_year,
       {_build_distinct_items_sql("primary_profession")},
       {_build_distinct_items_sql("known_for_titles", "list_contains(known_ids, item)")}
FROM {_build_most_complete_rows_sql(PEOPLE)} LEFT JOIN known USING (nconst)
"""
