"""DuckDB reference queries for the load jobs. Tests compare each job's output with its query."""

IS_INT = (
    "regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS INTEGER) IS NOT NULL"
)
IS_DECIMAL = (
    r"regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    " AND coalesce(isfinite(try_cast({0} AS DOUBLE)), false)"
)
VALUE_EXPRESSIONS = {
    "text": "{0}",
    "int": "try_cast({0} AS INTEGER)",
    "decimal": "try_cast({0} AS DOUBLE)",
    "list": "CASE WHEN regexp_full_match({0}, ',+') THEN [] ELSE split(rtrim({0}, ','), ',') END",
}


def _build_parse_query(
    table: str, required_fields: set[str], **field_types: str
) -> str:
    """Build a subquery with each line of `table`, its typed fields and a `fault` (null if valid)."""
    select_exprs = []
    error_cases = [f"WHEN len(f) <> {len(field_types)} THEN ['field_count', NULL]"]
    for position, (name, field_type) in enumerate(field_types.items(), start=1):
        raw_value = rf"nullif(f[{position}], '\N')"
        select_exprs.append(
            f"{VALUE_EXPRESSIONS[field_type].format(raw_value)} AS {name}"
        )
        if name in required_fields:
            error_cases.append(
                f"WHEN {raw_value} IS NULL THEN ['missing_required', '{name}']"
            )
        if field_type in ("int", "decimal"):
            is_valid_number = (IS_INT if field_type == "int" else IS_DECIMAL).format(
                raw_value
            )
            is_invalid = f"{raw_value} IS NOT NULL AND NOT ({is_valid_number})"
            error_cases.append(f"WHEN {is_invalid} THEN ['bad_number', '{name}']")
    return f"""(
        SELECT '{table}' AS source, line_id, file_name, line, {", ".join(select_exprs)},
               CASE {" ".join(error_cases)} END AS fault
        FROM (SELECT *, split(rtrim(line, chr(9)), chr(9)) AS f FROM {table}))"""


PARSED_TITLES = _build_parse_query(
    "title_lines",
    {"tconst", "is_adult"},
    tconst="text",
    title_type="text",
    primary_title="text",
    original_title="text",
    is_adult="int",
    start_year="int",
    end_year="int",
    runtime_minutes="int",
    genres="list",
)
PARSED_RATINGS = _build_parse_query(
    "rating_lines",
    {"tconst", "average_rating", "num_votes"},
    tconst="text",
    average_rating="decimal",
    num_votes="int",
)
PARSED_CREW = _build_parse_query(
    "crew_lines", {"tconst"}, tconst="text", directors="list", writers="list"
)
PARSED_PEOPLE = _build_parse_query(
    "people_lines",
    {"nconst"},
    nconst="text",
    primary_name="text",
    birth_year="int",
    death_year="int",
    primary_profession="list",
    known_for_titles="list",
)

_VALIDATED_LINES = " UNION ALL ".join(
    f"SELECT source, line_id, file_name, line, fault FROM {subquery}"
    for subquery in (PARSED_TITLES, PARSED_RATINGS, PARSED_CREW, PARSED_PEOPLE)
)

LOAD_TITLES = f"""
SELECT tconst, title_type, primary_title, original_title, is_adult, start_year, end_year,
       runtime_minutes, genres
FROM {PARSED_TITLES} WHERE fault IS NULL
"""

LOAD_RATINGS = f"SELECT tconst, average_rating, num_votes FROM {PARSED_RATINGS} WHERE fault IS NULL"

LOAD_CREW = f"SELECT tconst, directors, writers FROM {PARSED_CREW} WHERE fault IS NULL"

LOAD_PEOPLE = f"""
SELECT nconst, primary_name, birth_year, death_year, primary_profession, known_for_titles
FROM {PARSED_PEOPLE} WHERE fault IS NULL
"""

VALIDATE_ROWS = f"""
SELECT source, line_id, file_name, line, fault[1] AS reason, fault[2] AS field
FROM ({_VALIDATED_LINES}) WHERE fault IS NOT NULL
"""

STRICT_FILE_LOAD = f"""
WITH marked AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY source, file_name)
              AND split_part(line, chr(9), 1) IN ('tconst', 'nconst') AS is_header
    FROM ({_VALIDATED_LINES})),
files AS (
    SELECT source, file_name, count(*) FILTER (NOT is_header) AS records,
           min(line_id) FILTER (fault IS NOT NULL AND NOT is_header) AS first_bad_line_id
    FROM marked GROUP BY ALL)
SELECT source, file_name, if(first_bad_line_id IS NULL, 'loaded', 'failed') AS status,
       if(first_bad_line_id IS NULL, records, 0) AS rows_loaded, first_bad_line_id
FROM files
"""

RESUME_CATALOG_LOAD = f"""
SELECT source, file_name, count(*) - count(fault) AS rows_loaded, count(fault) AS rows_rejected
FROM ({_VALIDATED_LINES}) GROUP BY ALL
"""
