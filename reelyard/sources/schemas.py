"""Schemas for the catalog's four record types and the rating update feed."""

from dataclasses import dataclass

TEXT = "string"
INT = "int"
DECIMAL = "double"
LIST = "array<string>"


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class TableLayout:
    """Schema and table names for one record type.

    `name` is the typed table, `line_table` is the archive table of raw lines, and `dump_name` is
    the conventional file name of a full dump. `fields` are in the order they appear in a line.
    """

    name: str
    line_table: str
    dump_name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


TITLES = TableLayout(
    "titles",
    "title_lines",
    "title.basics.tsv",
    (
        Field("tconst", TEXT, required=True),
        Field("title_type", TEXT),
        Field("primary_title", TEXT),
        Field("original_title", TEXT),
        Field("is_adult", INT, required=True),
        Field("start_year", INT),
        Field("end_year", INT),
        Field("runtime_minutes", INT),
        Field("genres", LIST),
    ),
)

RATINGS = TableLayout(
    "ratings",
    "rating_lines",
    "title.ratings.tsv",
    (
        Field("tconst", TEXT, required=True),
        Field("average_rating", DECIMAL, required=True),
        Field("num_votes", INT, required=True),
    ),
)

CREW = TableLayout(
    "crew",
    "crew_lines",
    "title.crew.tsv",
    (
        Field("tconst", TEXT, required=True),
        Field("directors", LIST),
        Field("writers", LIST),
    ),
)

PEOPLE = TableLayout(
    "people",
    "people_lines",
    "name.basics.tsv",
    (
        Field("nconst", TEXT, required=True),
        Field("primary_name", TEXT),
        Field("birth_year", INT),
        Field("death_year", INT),
        Field("primary_profession", LIST),
        Field("known_for_titles", LIST),
    ),
)

LAYOUTS = (TITLES, RATINGS, CREW, PEOPLE)

LINE_SCHEMA = "line_id bigint, file_name string, line string"

RATING_UPDATE_SCHEMA = (
    "update_id bigint, tconst string, average_rating double, num_votes int, "
    "updated_at timestamp_ntz, received_at timestamp_ntz"
)
