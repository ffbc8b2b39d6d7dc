"""The batch analyses stated plainly in DuckDB SQL, with their default parameters.

The statements ignore scale and say only what is right. The tests compare each job with its own.
"""

from reelyard.sources.schemas import LAYOUTS, LIST, TEXT
from reelyard.sources.sql import LOAD_CREW, LOAD_PEOPLE, LOAD_RATINGS, LOAD_TITLES

DECADE = "(floor(start_year / 10) * 10)::INTEGER"
IN_STUDIED_YEARS = "start_year >= 1900 AND start_year < 2030"
IS_FILM_OR_SERIES = "title_type IN ('movie', 'tvSeries')"
IS_ACCLAIMED = "average_rating > 8.5 AND num_votes >= 10000"
IN_CREW_PERIODS = """(start_year BETWEEN 1995 AND 2000 OR start_year BETWEEN 2005 AND 2010
                      OR start_year BETWEEN 2015 AND 2020)"""
WEIGHTED_RATING = "sum(average_rating * num_votes) / nullif(sum(num_votes), 0)"

GENRE_ITEMS = "(SELECT *, unnest(genres) AS genre FROM titles)"
TITLE_YEARS = "(SELECT tconst, min(start_year) AS start_year FROM titles GROUP BY ALL)"
SMALLEST_NAMES = (
    "(SELECT nconst, min(primary_name) AS primary_name FROM people GROUP BY ALL)"
)
BEST_RATINGS = """(
    SELECT * FROM ratings QUALIFY
    row_number() OVER (PARTITION BY tconst ORDER BY num_votes DESC, average_rating DESC) = 1)"""
MENTIONS = """(
    SELECT tconst, 'director' AS role, unnest(directors) AS nconst FROM crew
    UNION ALL SELECT tconst, 'writer', unnest(writers) FROM crew)"""
CREDITS = f"(SELECT DISTINCT nconst, tconst FROM {MENTIONS})"
DIRECTOR_ITEMS = "(SELECT tconst, unnest(directors) AS nconst FROM crew)"

GENRE_PERIOD_COUNTS = f"""
SELECT title_type, genre,
       count(*) FILTER (start_year BETWEEN 1990 AND 2000) AS base_count,
       count(*) FILTER (start_year BETWEEN 2010 AND 2020) AS target_count,
       target_count - base_count AS growth, growth / nullif(base_count, 0) AS growth_rate
FROM {GENRE_ITEMS} WHERE {IS_FILM_OR_SERIES}
GROUP BY title_type, genre HAVING base_count + target_count > 0
"""

GENRE_GROWTH = f"""
SELECT (row_number() OVER (ORDER BY growth DESC, genre))::INTEGER AS rank, genre, growth
FROM (SELECT genre, sum(growth)::BIGINT AS growth FROM ({GENRE_PERIOD_COUNTS}) GROUP BY ALL)
ORDER BY rank LIMIT 5
"""

GENRE_DECADE_TOTALS = f"""
SELECT {DECADE} AS decade, genre, count(*) AS entries, sum(num_votes)::BIGINT AS total_votes,
       {WEIGHTED_RATING} AS rating, avg(average_rating) AS plain_rating
FROM {GENRE_ITEMS} JOIN ratings USING (tconst) WHERE {IN_STUDIED_YEARS} GROUP BY ALL
"""

GENRE_DECADE_RATINGS = f"SELECT * FROM ({GENRE_DECADE_TOTALS}) WHERE entries >= 5"

TOP_GENRES_BY_DECADE = f"""
SELECT decade, (row_number() OVER best)::INTEGER AS rank, genre, rating
FROM ({GENRE_DECADE_RATINGS})
WINDOW best AS (PARTITION BY decade ORDER BY round(rating, 9) DESC NULLS LAST, genre)
QUALIFY rank <= 3
"""

DIRECTOR_MEAN_RATINGS = f"""
SELECT nconst, primary_name AS name, entries, rating
FROM (SELECT nconst, count(*) AS entries, avg(average_rating) AS rating
      FROM {DIRECTOR_ITEMS} JOIN ratings USING (tconst) GROUP BY ALL)
JOIN people USING (nconst) WHERE entries >= 3 AND primary_name IS NOT NULL
"""

ACCLAIMED_DIRECTOR_CREDITS = f"""
SELECT tconst, unnest(directors) AS nconst,
       generate_subscripts(directors, 1)::INTEGER AS position, average_rating, num_votes
FROM ratings JOIN crew USING (tconst) WHERE {IS_ACCLAIMED}
"""

TOP_DIRECTORS = f"""
SELECT (row_number() OVER (ORDER BY round(rating, 9) DESC, primary_name))::INTEGER AS rank,
       primary_name AS name, rating
FROM (SELECT nconst, avg(average_rating) AS rating FROM ({ACCLAIMED_DIRECTOR_CREDITS})
      GROUP BY ALL HAVING count(*) >= 3)
JOIN people USING (nconst) WHERE primary_name IS NOT NULL ORDER BY rank LIMIT 10
"""

TOP_DIRECTORS_BY_THRESHOLD = f"""
WITH means AS (
    SELECT rating_above, min_votes, nconst, avg(average_rating) AS rating
    FROM {DIRECTOR_ITEMS} JOIN ratings USING (tconst)
    JOIN (SELECT unnest([7.5, 8.0, 8.5])::DOUBLE AS rating_above) ON average_rating > rating_above
    JOIN (SELECT unnest([1000, 10000, 100000]) AS min_votes) ON num_votes >= min_votes
    GROUP BY ALL HAVING count(*) >= 3)
SELECT rating_above, min_votes, (row_number() OVER best)::INTEGER AS rank, primary_name AS name,
       rating
FROM means JOIN people USING (nconst) WHERE primary_name IS NOT NULL
WINDOW best AS (PARTITION BY rating_above, min_votes ORDER BY round(rating, 9) DESC, primary_name)
QUALIFY rank <= 10
"""

PERSON_TITLE_COUNTS = f"""
SELECT nconst, coalesce(primary_name, '') AS name, title_count
FROM (SELECT nconst, count(*) AS title_count FROM {CREDITS} GROUP BY ALL) JOIN people USING (nconst)
"""

PERIOD_TITLE_COUNTS = f"""
SELECT nconst, count(*) AS title_count FROM {CREDITS}
WHERE tconst IN (SELECT tconst FROM titles WHERE {IN_CREW_PERIODS}) GROUP BY ALL
"""

_PROLIFIC_RANKING = f"""
SELECT row_number() OVER (ORDER BY title_count DESC, coalesce(primary_name, '')) AS rank,
       coalesce(primary_name, '') AS name, title_count
FROM ({PERIOD_TITLE_COUNTS}) JOIN people USING (nconst)
"""

PROLIFIC_CREW = f"""
SELECT rank::INTEGER AS rank, name, title_count FROM ({_PROLIFIC_RANKING}) ORDER BY rank LIMIT 10
"""

EXPORT_RESULTS = f"""
SELECT unnest(['parquet', 'json', 'csv']) AS format, * FROM ({_PROLIFIC_RANKING})
"""

HEADLINE_ANALYSES = f"""
SELECT 'top_genres_by_decade' AS analysis, decade, rank, genre AS label, rating AS value
FROM ({TOP_GENRES_BY_DECADE})
UNION ALL SELECT 'genre_growth', NULL, rank, genre, growth FROM ({GENRE_GROWTH})
UNION ALL SELECT 'top_directors', NULL, rank, name, rating FROM ({TOP_DIRECTORS})
UNION ALL SELECT 'prolific_crew', NULL, rank, name, title_count FROM ({PROLIFIC_CREW})
"""

CATALOG_REPORT = f"""
WITH titles AS ({LOAD_TITLES}), ratings AS ({LOAD_RATINGS}), crew AS ({LOAD_CREW}),
     people AS ({LOAD_PEOPLE})
{HEADLINE_ANALYSES}
"""

GENRE_PAIRS = f"""
WITH tagged AS (SELECT DISTINCT tconst, genre FROM {GENRE_ITEMS}),
counted AS (SELECT *, count(*) OVER (PARTITION BY genre) AS own FROM tagged)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count,
       count(*) * (SELECT count(DISTINCT tconst) FROM tagged) / (a.own * b.own) AS lift
FROM counted a JOIN counted b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.own, b.own
"""

GENRE_TRENDS_BY_YEAR = f"""
WITH used AS (SELECT * FROM titles WHERE {IS_FILM_OR_SERIES} AND {IN_STUDIED_YEARS}),
items AS (SELECT tconst, start_year, unnest(genres) AS genre FROM used),
grid AS (SELECT genre, unnest(range(1900, 2030))::INTEGER AS start_year
         FROM (SELECT DISTINCT genre FROM items)),
counts AS (SELECT genre, start_year, count(DISTINCT tconst) AS title_count
           FROM grid LEFT JOIN items USING (genre, start_year) GROUP BY ALL),
totals AS (SELECT start_year, count(DISTINCT tconst) AS total FROM used GROUP BY ALL)
SELECT genre, start_year, title_count, title_count / total AS share,
       title_count - lag(title_count) OVER years AS yearly_change,
       avg(title_count) OVER (years ROWS 4 PRECEDING) AS moving_mean
FROM counts LEFT JOIN totals USING (start_year)
WINDOW years AS (PARTITION BY genre ORDER BY start_year)
"""

FORECAST_GENRE_OUTPUT = f"""
WITH items AS (SELECT * FROM {GENRE_ITEMS} WHERE {IS_FILM_OR_SERIES}),
grid AS (SELECT genre, unnest(range(1990, 2026))::INTEGER AS start_year
         FROM (SELECT DISTINCT genre FROM items WHERE start_year BETWEEN 1990 AND 2020)),
counts AS (SELECT genre, start_year, count(DISTINCT tconst) AS n
           FROM grid LEFT JOIN items USING (genre, start_year) GROUP BY ALL),
fits AS (SELECT genre, regr_slope(n, start_year) AS rise, regr_intercept(n, start_year) AS base
         FROM counts WHERE start_year <= 2020 GROUP BY ALL)
SELECT genre, start_year AS forecast_year, round(rise, 6) AS slope,
       round(greatest(base + rise * start_year, 0), 6) AS forecast, n AS actual_count
FROM counts JOIN fits USING (genre) WHERE start_year > 2020
"""

SERIES_RUNNING_BY_YEAR = f"""
SELECT genre, run_year::INTEGER AS run_year, count(DISTINCT tconst) AS running,
       count(DISTINCT tconst) FILTER (start_year = run_year) AS started,
       count(DISTINCT tconst) FILTER (end_year = run_year) AS ended
FROM {GENRE_ITEMS} JOIN range(1900, 2030) AS years(run_year)
     ON run_year BETWEEN start_year AND coalesce(end_year, 2030)
WHERE title_type = 'tvSeries' GROUP BY ALL
"""

RATED_TITLES = f"""
SELECT tconst, title_type, primary_title, start_year, {DECADE} AS decade, average_rating,
       num_votes, average_rating * num_votes AS weighted_score
FROM titles JOIN ratings USING (tconst)
"""

ELIGIBLE_RATINGS = f"""
SELECT * FROM ratings
WHERE tconst IN (SELECT tconst FROM titles WHERE {IN_STUDIED_YEARS} AND genres IS NOT NULL)
"""

PERIOD_CREW = f"""
SELECT tconst, coalesce(directors, []) AS directors, coalesce(writers, []) AS writers
FROM crew WHERE tconst IN (SELECT tconst FROM titles WHERE {IN_CREW_PERIODS})
"""

DISTINCT_CREDITS = f"""
SELECT nconst, tconst, bool_or(role = 'director') AS directed, bool_or(role = 'writer') AS wrote,
       count(*) AS mentions
FROM {MENTIONS} GROUP BY ALL
"""

TITLE_DETAILS = f"""
WITH named AS (
    SELECT DISTINCT tconst, role, nconst, coalesce(primary_name, '') AS name
    FROM {MENTIONS} JOIN {SMALLEST_NAMES} USING (nconst)),
makers AS (
    SELECT tconst, list(name ORDER BY name) FILTER (role = 'director') AS directors,
           list(name ORDER BY name) FILTER (role = 'writer') AS writers
    FROM named GROUP BY ALL)
SELECT tconst, title_type, primary_title, start_year, average_rating, num_votes,
       coalesce(directors, []) AS director_names, coalesce(writers, []) AS writer_names
FROM titles LEFT JOIN {BEST_RATINGS} USING (tconst) LEFT JOIN makers USING (tconst)
"""

PROLIFIC_CREW_BY_PERIOD = f"""
WITH counts AS (
    SELECT period_start, nconst, count(DISTINCT tconst) AS title_count
    FROM {CREDITS} JOIN titles USING (tconst)
    JOIN (VALUES (1995), (2005), (2015)) AS periods(period_start)
         ON start_year BETWEEN period_start AND period_start + 5
    GROUP BY ALL),
earlier AS (SELECT period_start + 10 AS period_start, nconst, title_count AS n FROM counts)
SELECT period_start, (row_number() OVER busiest)::INTEGER AS rank, nconst,
       coalesce(primary_name, '') AS name, title_count,
       if(period_start > 1995, coalesce(n, 0), NULL) AS previous_count
FROM counts JOIN {SMALLEST_NAMES} USING (nconst) LEFT JOIN earlier USING (period_start, nconst)
WINDOW busiest AS (
    PARTITION BY period_start ORDER BY title_count DESC, coalesce(primary_name, ''), nconst)
QUALIFY rank <= 10
"""

TOP_CREW_BY_GENRE = f"""
WITH works AS (
    SELECT DISTINCT genre, role, nconst, tconst, average_rating
    FROM {BEST_RATINGS} JOIN {GENRE_ITEMS} USING (tconst) JOIN {MENTIONS} USING (tconst)
    WHERE {IS_ACCLAIMED}),
means AS (
    SELECT genre, role, nconst, count(*) AS title_count, avg(average_rating) AS rating
    FROM works GROUP BY ALL)
SELECT genre, role, (row_number() OVER best)::INTEGER AS rank, nconst, primary_name AS name,
       title_count, rating
FROM means JOIN {SMALLEST_NAMES} USING (nconst) WHERE title_count >= 3 AND primary_name IS NOT NULL
WINDOW best AS (PARTITION BY genre, role ORDER BY round(rating, 9) DESC, primary_name, nconst)
QUALIFY rank <= 10
"""

CAREER_SUMMARY = f"""
WITH totals AS (
    SELECT nconst, count(*) AS title_count, count(*) FILTER (directed) AS directed_count,
           count(*) FILTER (wrote) AS written_count, min(start_year) AS first_year,
           max(start_year) AS last_year, {WEIGHTED_RATING} AS rating
    FROM ({DISTINCT_CREDITS}) LEFT JOIN {TITLE_YEARS} USING (tconst)
    LEFT JOIN {BEST_RATINGS} USING (tconst) GROUP BY ALL),
years AS (
    SELECT DISTINCT nconst, start_year,
           start_year - dense_rank() OVER (PARTITION BY nconst ORDER BY start_year) AS run
    FROM {CREDITS} JOIN {TITLE_YEARS} USING (tconst) WHERE start_year IS NOT NULL),
runs AS (
    SELECT nconst, max(n) AS longest
    FROM (SELECT nconst, run, count(*) AS n FROM years GROUP BY ALL) GROUP BY ALL),
favourites AS (
    SELECT nconst, first(genre ORDER BY n DESC, genre) AS main_genre
    FROM (SELECT nconst, genre, count(DISTINCT tconst) AS n
          FROM {CREDITS} JOIN {GENRE_ITEMS} USING (tconst) GROUP BY ALL)
    GROUP BY ALL)
SELECT nconst, title_count, directed_count, written_count, first_year, last_year,
       coalesce(longest, 0)::INTEGER AS longest_run, rating, main_genre
FROM totals LEFT JOIN runs USING (nconst) LEFT JOIN favourites USING (nconst)
"""

PERSON_BEST_TITLES = f"""
SELECT nconst, count(*) AS rated_count,
       list(struct_pack(tconst, average_rating, num_votes)
            ORDER BY average_rating DESC, num_votes DESC, tconst)[:3] AS best_titles
FROM {CREDITS} JOIN {BEST_RATINGS} USING (tconst) GROUP BY nconst
"""

DIRECTOR_TRACK_RECORD = f"""
SELECT nconst, tconst, start_year, average_rating AS rating, count(*) OVER earlier AS prior_titles,
       avg(average_rating) OVER earlier AS prior_rating
FROM (SELECT DISTINCT * FROM {DIRECTOR_ITEMS}) JOIN {TITLE_YEARS} USING (tconst)
LEFT JOIN {BEST_RATINGS} USING (tconst) WHERE start_year IS NOT NULL
WINDOW earlier AS (
    PARTITION BY nconst ORDER BY start_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RANKED_RATINGS = """
SELECT row_number() OVER (ORDER BY average_rating DESC, num_votes DESC, tconst) AS position,
       rank() OVER (ORDER BY average_rating DESC) AS rating_rank, tconst, average_rating, num_votes
FROM ratings ORDER BY position
"""

TOP_TITLES_BY_GENRE_YEAR = f"""
SELECT start_year, genre, (row_number() OVER best)::INTEGER AS rank, tconst, average_rating,
       num_votes
FROM (SELECT DISTINCT start_year, genre, tconst FROM {GENRE_ITEMS} WHERE start_year IS NOT NULL)
JOIN {BEST_RATINGS} USING (tconst)
WINDOW best AS (PARTITION BY start_year, genre ORDER BY average_rating DESC, num_votes DESC, tconst)
QUALIFY rank <= 3
"""

WEIGHTED_TITLE_CHART = f"""
WITH scored AS (
    SELECT *, (num_votes * average_rating + 10000 * (SELECT avg(average_rating)
                                                     FROM {BEST_RATINGS}))
              / (num_votes::BIGINT + 10000) AS score
    FROM (SELECT title_type, tconst, min(primary_title) AS primary_title
          FROM titles WHERE {IS_FILM_OR_SERIES} GROUP BY ALL)
    JOIN {BEST_RATINGS} USING (tconst))
SELECT title_type, (row_number() OVER best)::INTEGER AS rank, tconst, primary_title,
       average_rating, num_votes, score
FROM scored WINDOW best AS (PARTITION BY title_type ORDER BY round(score, 9) DESC, tconst)
QUALIFY rank <= 100
"""

TITLE_STANDING = f"""
SELECT tconst, title_type, decade, average_rating AS rating, count(*) OVER peers AS peer_count,
       (rank() OVER (peers ORDER BY average_rating) - 1) / count(*) OVER peers AS share_below,
       median(average_rating) OVER peers AS peer_median
FROM (SELECT DISTINCT tconst, title_type, {DECADE} AS decade FROM titles
      WHERE title_type IS NOT NULL AND start_year IS NOT NULL)
JOIN {BEST_RATINGS} USING (tconst)
WINDOW peers AS (PARTITION BY title_type, decade)
"""

CATALOG_CUBE = f"""
WITH cells AS (
    SELECT tconst, title_type, {DECADE} AS decade,
           unnest(if(len(genres) > 0, genres, [NULL])) AS genre
    FROM titles),
members AS (
    SELECT concat_ws(',', if(grouping(title_type) = 0, 'title_type', NULL),
                     if(grouping(decade) = 0, 'decade', NULL),
                     if(grouping(genre) = 0, 'genre', NULL)) AS grouped_by,
           title_type, decade, genre, tconst
    FROM cells GROUP BY tconst, CUBE (title_type, decade, genre))
SELECT grouped_by, title_type, decade, genre, count(*) AS title_count,
       coalesce(sum(num_votes), 0)::BIGINT AS total_votes, {WEIGHTED_RATING} AS rating
FROM members LEFT JOIN {BEST_RATINGS} USING (tconst) GROUP BY ALL
"""

RATING_HISTORY = """
WITH counted AS (
    SELECT * FROM rating_updates
    QUALIFY row_number() OVER (PARTITION BY tconst, updated_at ORDER BY update_id DESC) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY updated_at)
              - row_number() OVER (PARTITION BY tconst, average_rating ORDER BY updated_at) AS run
    FROM counted)
SELECT tconst, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY tconst ORDER BY min(updated_at)) AS valid_to,
       average_rating, arg_max(num_votes, updated_at) AS num_votes, count(*) AS readings
FROM numbered GROUP BY tconst, average_rating, run
"""

TRENDING_TITLES = """
WITH steps AS (
    SELECT *, date_trunc('week', updated_at)::DATE AS week_start,
           num_votes - lag(num_votes) OVER (PARTITION BY tconst ORDER BY updated_at, update_id) step
    FROM rating_updates),
weeks AS (
    SELECT week_start, tconst, sum(step)::INTEGER AS votes_gained,
           last(num_votes ORDER BY updated_at, update_id) AS num_votes
    FROM steps GROUP BY ALL)
SELECT week_start, (row_number() OVER rising)::INTEGER AS rank, tconst, votes_gained, num_votes
FROM weeks WHERE votes_gained > 0
WINDOW rising AS (PARTITION BY week_start ORDER BY votes_gained DESC, tconst)
QUALIFY rank <= 10
"""

TOP_DIRECTORS_BY_MONTH = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', updated_at)::DATE AS month_start FROM rating_updates),
updated AS (
    SELECT month_start, tconst, average_rating, num_votes
    FROM months JOIN rating_updates ON updated_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, tconst ORDER BY updated_at DESC, update_id DESC) = 1),
standing AS (
    SELECT * FROM updated UNION ALL
    SELECT * FROM (SELECT * FROM months, ratings) ANTI JOIN updated USING (month_start, tconst)),
means AS (
    SELECT month_start, nconst, avg(average_rating) AS rating
    FROM standing JOIN {DIRECTOR_ITEMS} USING (tconst) WHERE {IS_ACCLAIMED}
    GROUP BY ALL HAVING count(*) >= 3)
SELECT month_start, (row_number() OVER best)::INTEGER AS rank, primary_name AS name, rating
FROM means JOIN people USING (nconst) WHERE primary_name IS NOT NULL
WINDOW best AS (PARTITION BY month_start ORDER BY round(rating, 9) DESC, primary_name)
QUALIFY rank <= 10
"""

KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{layout.name}' AS source, {layout.key} AS record_id, count(*) AS row_count,
               count(DISTINCT to_json({layout.name})) AS version_count
        FROM {layout.name} GROUP BY ALL HAVING count(*) > 1"""
    for layout in LAYOUTS
)

REFERENCE_AUDIT = f"""
WITH title_ids AS (
    SELECT 'ratings.tconst' AS link, tconst FROM ratings
    UNION ALL SELECT 'crew.tconst', tconst FROM crew
    UNION ALL SELECT 'people.known_for_titles', unnest(known_for_titles) FROM people)
SELECT link, tconst AS missing_id, count(*) AS mentions
FROM title_ids ANTI JOIN titles USING (tconst) GROUP BY ALL
UNION ALL
SELECT 'crew.' || role || 's', nconst, count(*)
FROM {MENTIONS} ANTI JOIN people USING (nconst) GROUP BY ALL
"""

ID_REPAIRS = f"""
WITH known AS (SELECT false AS is_person, tconst AS id FROM titles
               UNION SELECT true, nconst FROM people)
SELECT link, missing_id, mentions, min(id) AS repaired_id
FROM ({REFERENCE_AUDIT}) JOIN known ON lower(trim(id, ' ')) = lower(trim(missing_id, ' '))
     AND is_person = (link IN ('crew.directors', 'crew.writers'))
GROUP BY ALL HAVING count(*) = 1
"""

GENRE_SPELLINGS = f"""
SELECT *, first(genre) OVER variants AS usual_spelling
FROM (SELECT genre, count(*) AS entries FROM {GENRE_ITEMS} GROUP BY ALL)
WINDOW variants AS (PARTITION BY lower(trim(genre, ' ')) ORDER BY entries DESC, genre)
QUALIFY genre <> usual_spelling
"""

PLAUSIBILITY_AUDIT = f"""
WITH releases AS (SELECT tconst, min(start_year) AS released FROM titles
                  WHERE start_year BETWEEN 1874 AND 2029 GROUP BY ALL),
births AS (SELECT nconst, min(birth_year) AS born FROM people GROUP BY ALL),
findings(source, record_id, problem) AS (
    SELECT 'titles', tconst, 'unlikely_year' FROM titles WHERE start_year NOT BETWEEN 1874 AND 2029
    UNION ALL SELECT 'titles', tconst, 'ends_before_start' FROM titles WHERE end_year < start_year
    UNION ALL SELECT 'titles', tconst, 'unlikely_runtime' FROM titles
              WHERE runtime_minutes NOT BETWEEN 1 AND 10080
    UNION ALL SELECT 'titles', tconst, 'unknown_adult_flag' FROM titles WHERE is_adult NOT IN (0, 1)
    UNION ALL SELECT 'ratings', tconst, 'rating_off_scale' FROM ratings
              WHERE average_rating NOT BETWEEN 1 AND 10
    UNION ALL SELECT 'ratings', tconst, 'rated_without_votes' FROM ratings WHERE num_votes < 1
    UNION ALL SELECT 'people', nconst, 'dies_before_birth' FROM people WHERE death_year < birth_year
    UNION ALL SELECT 'people', nconst, 'unlikely_lifetime' FROM people
              WHERE death_year::BIGINT - birth_year > 122
    UNION ALL SELECT 'people', nconst, 'credited_before_birth'
              FROM {CREDITS} JOIN releases USING (tconst) JOIN births USING (nconst)
              WHERE released < born)
SELECT *, count(*) AS occurrences FROM findings GROUP BY ALL
"""

_IS_EMPTY = {TEXT: "{0} = ''", LIST: "len({0}) = 0"}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{layout.name}' AS source, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count({field.name}) AS null_count,
               count(*) FILTER ({_IS_EMPTY.get(field.type, "false").format(field.name)})
                   AS empty_count,
               count(DISTINCT {field.name}) AS distinct_count,
               min({"NULL" if field.type in _IS_EMPTY else field.name})::DOUBLE AS min_value,
               max({"NULL" if field.type in _IS_EMPTY else field.name})::DOUBLE AS max_value
        FROM {layout.name}"""
    for layout in LAYOUTS
    for field in layout.fields
)

# The exact figures that the estimates approximate.

EXACT_CREW_BY_GENRE_DECADE = f"""
SELECT genre, {DECADE} AS decade, count(DISTINCT nconst) AS people
FROM {GENRE_ITEMS} JOIN {MENTIONS} USING (tconst) WHERE {IN_STUDIED_YEARS}
GROUP BY GROUPING SETS ((genre, decade), (genre))
"""

SORTED_VOTES_BY_DECADE_GENRE = f"""
SELECT {DECADE} AS decade, genre, list(num_votes ORDER BY num_votes) AS votes
FROM {GENRE_ITEMS} JOIN ratings USING (tconst) WHERE {IN_STUDIED_YEARS} GROUP BY ALL
"""

EXACT_MENTION_COUNTS = (
    f"SELECT nconst, count(*) AS mentions FROM {MENTIONS} GROUP BY ALL"
)
