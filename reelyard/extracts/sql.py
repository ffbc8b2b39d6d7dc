"""DuckDB reference queries for testing the extract jobs with their default parameters."""

from reelyard.plans import sql as analyses
from reelyard.sources.schemas import CREW, RATINGS, TITLES, TableLayout
from reelyard.sources.sql import IS_DECIMAL, IS_INT, VALUE_EXPRESSIONS


def _build_raw_fields_sql(layout: TableLayout) -> str:
    field_exprs = (
        rf"nullif(f[{position}], '\N') AS {name}"
        for position, name in enumerate(layout.columns, start=1)
    )
    return rf"""
        SELECT line_id, {", ".join(field_exprs)}
        FROM (SELECT *, if(regexp_full_match(line, '\t+'), [], split(rtrim(line, chr(9)), chr(9))) f
              FROM {layout.line_table})"""


_TITLE_ATTRIBUTES = "SELECT tconst, title_type, start_year, genres FROM titles"
_GENRE_RATINGS = f"SELECT genre, decade, rating FROM ({analyses.GENRE_DECADE_RATINGS})"

TITLE_FIELDS = _build_raw_fields_sql(TITLES)

CREW_LISTS = f"""
SELECT line_id, tconst, {VALUE_EXPRESSIONS["list"].format("directors")} AS directors,
       {VALUE_EXPRESSIONS["list"].format("writers")} AS writers
FROM ({_build_raw_fields_sql(CREW)})
"""

RATING_NUMBERS = f"""
SELECT line_id, rating_text,
       if({IS_DECIMAL.format("rating_text")}, try_cast(rating_text AS DOUBLE), NULL) average_rating,
       votes_text,
       if({IS_INT.format("votes_text")}, try_cast(votes_text AS INTEGER), NULL) num_votes
FROM ({_build_raw_fields_sql(RATINGS)}) AS fields(line_id, tconst, rating_text, votes_text)
"""

USABLE_TITLES = (
    f"{_TITLE_ATTRIBUTES} WHERE start_year IS NOT NULL AND genres IS NOT NULL"
)

FILMS_AND_SERIES = f"{_TITLE_ATTRIBUTES} WHERE {analyses.IS_FILM_OR_SERIES}"

STUDIED_TITLES = f"{_TITLE_ATTRIBUTES} WHERE {analyses.IN_STUDIED_YEARS}"

PERIOD_TITLES = f"{_TITLE_ATTRIBUTES} WHERE {analyses.IN_CREW_PERIODS}"

TITLE_DECADES = f"SELECT *, {analyses.DECADE} AS decade FROM ({_TITLE_ATTRIBUTES})"

GENRE_ENTRIES = (
    f"SELECT tconst, title_type, start_year, genre FROM {analyses.GENRE_ITEMS}"
)

GROWTH_WEIGHTS = f"""
SELECT *, CASE WHEN start_year BETWEEN 1990 AND 2000 THEN -1
               WHEN start_year BETWEEN 2010 AND 2020 THEN 1 ELSE 0 END AS weight
FROM ({FILMS_AND_SERIES})
"""

GROWTH_BY_GENRE = f"""
SELECT genre, sum(base_count)::BIGINT AS base_count, sum(target_count)::BIGINT AS target_count,
       sum(growth)::BIGINT AS growth
FROM ({analyses.GENRE_PERIOD_COUNTS}) GROUP BY genre
"""

ESTABLISHED_GENRES = f"""
SELECT {analyses.DECADE} AS decade, genre, count(*) AS entries
FROM {analyses.GENRE_ITEMS} WHERE {analyses.IN_STUDIED_YEARS} GROUP BY ALL HAVING entries >= 5
"""

ACCLAIMED_RATINGS = f"SELECT * FROM ratings WHERE {analyses.IS_ACCLAIMED}"

RATING_SCORES = "SELECT *, average_rating * num_votes AS weighted_score FROM ratings"

MOST_VOTED_TITLES = f"""
SELECT (row_number() OVER (ORDER BY num_votes DESC, tconst))::INTEGER AS rank, *
FROM {analyses.BEST_RATINGS} ORDER BY rank LIMIT 100
"""

FILM_AND_SERIES_RATINGS = (
    f"SELECT * FROM ratings SEMI JOIN ({FILMS_AND_SERIES}) USING (tconst)"
)

TITLE_RATING_TOTALS = f"""
SELECT tconst, {analyses.DECADE} AS decade, genres, entries, total_votes, score_sum, rating_sum
FROM titles JOIN (
    SELECT tconst, count(*) AS entries, sum(num_votes)::BIGINT AS total_votes,
           sum(average_rating * num_votes) AS score_sum, sum(average_rating) AS rating_sum
    FROM ratings GROUP BY tconst) USING (tconst)
WHERE {analyses.IN_STUDIED_YEARS} AND genres IS NOT NULL
"""

TYPE_DECADE_RATINGS = f"""
SELECT title_type, decade, count(*) AS entries, sum(num_votes)::BIGINT AS total_votes,
       {analyses.WEIGHTED_RATING} AS rating
FROM ({TITLE_DECADES}) JOIN ratings USING (tconst) GROUP BY ALL
"""

GENRE_RATING_TIMELINE = f"{_GENRE_RATINGS} ORDER BY genre, decade"

BEST_DECADES_BY_GENRE = f"""
SELECT *, (row_number() OVER best)::INTEGER AS rank FROM ({_GENRE_RATINGS})
WINDOW best AS (PARTITION BY genre ORDER BY round(rating, 9) DESC NULLS LAST, decade)
QUALIFY rank <= 3
"""

GENRE_LISTS_BY_DECADE = f"""
SELECT decade, list(struct_pack(genre, rating) ORDER BY rank) AS genres
FROM ({analyses.TOP_GENRES_BY_DECADE}) GROUP BY decade ORDER BY decade
"""

PERSON_NAMES = "SELECT nconst, primary_name AS name FROM people"

COMPLETE_CREW = """
SELECT tconst, coalesce(directors, []) AS directors, coalesce(writers, []) AS writers FROM crew
"""

CREW_MENTIONS = f"SELECT * FROM {analyses.MENTIONS}"

FILM_AND_SERIES_CREW = (
    f"SELECT * FROM crew SEMI JOIN ({FILMS_AND_SERIES}) USING (tconst)"
)

RATED_DIRECTOR_CREDITS = f"""
SELECT DISTINCT nconst, tconst, average_rating, num_votes
FROM {analyses.DIRECTOR_ITEMS} JOIN {analyses.BEST_RATINGS} USING (tconst)
"""

DIRECTOR_AVERAGES = f"""
SELECT nconst, count(*) AS entries, avg(average_rating) AS rating
FROM ({RATED_DIRECTOR_CREDITS}) GROUP BY nconst
"""

DIRECTOR_CANDIDATES = f"""
SELECT nconst, primary_name AS name, entries, rating
FROM (SELECT nconst, count(*) AS entries, avg(average_rating) AS rating
      FROM ({analyses.ACCLAIMED_DIRECTOR_CREDITS}) GROUP BY nconst)
JOIN people USING (nconst) WHERE entries >= 3 AND primary_name IS NOT NULL
"""

BEST_DIRECTORS_OVERALL = f"""
SELECT (row_number() OVER (ORDER BY round(rating, 9) DESC, primary_name, nconst))::INTEGER AS rank,
       nconst, primary_name AS name, entries, rating
FROM ({DIRECTOR_AVERAGES}) JOIN people USING (nconst)
WHERE entries >= 3 AND primary_name IS NOT NULL ORDER BY rank LIMIT 10
"""

PERIOD_TITLE_COUNTS = analyses.PERIOD_TITLE_COUNTS

PROLIFIC_CANDIDATES = f"""
SELECT nconst, coalesce(primary_name, '') AS name, title_count
FROM ({PERIOD_TITLE_COUNTS}) JOIN people USING (nconst)
"""
