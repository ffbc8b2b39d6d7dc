"""Builds small test catalogs. All names, IDs and malformed lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from reelyard.sources.schemas import (
    LAYOUTS,
    LINE_SCHEMA,
    RATING_UPDATE_SCHEMA,
    TableLayout,
)
from tests.support import build_arrow_table

SCHEMAS = {
    **{layout.name: layout.schema for layout in LAYOUTS},
    **{layout.line_table: LINE_SCHEMA for layout in LAYOUTS},
    "rating_updates": RATING_UPDATE_SCHEMA,
}

# These two characters sort differently by code point than by UTF-16 code unit.
WIDE_TILDE, CLAPPER = "\uff5e", "\U0001f3ac"

TITLE_IDS = [f"tt{number}" for number in range(280)] + ["", " tt1", "TT1", "tconst"]
PERSON_IDS = [f"nm{number}" for number in range(138)] + ["", " nm1", "NM1", "\\N"]
PERSON_IDS += [WIDE_TILDE, CLAPPER]
GENRES = (
    ["Drama"] * 4 + ["Comedy"] * 3 + ["drama", "Drama ", "", "\\N", WIDE_TILDE, CLAPPER]
)
TYPES = ["movie"] * 4 + ["tvSeries"] * 3 + ["short", "Movie", "movie ", "", None]
NAMES = [
    "Ann",
    "Ann",
    "ann",
    " Ann ",
    "",
    None,
    'Bo "B" Lee',
    "Lee, Bo",
    "end\\",
    '"',
    '""',
]
NAMES += ["Zoë", WIDE_TILDE, CLAPPER, "null", "#1"]
YEARS = [None, -5, 0, 199, 1899, 1900, 1989, 1990, 1994, 2001, 2029, 2030, 9999]
YEARS += 2 * [1995, 1996, 1997, 2000, 2005, 2009, 2010, 2011, 2015, 2019, 2020, 2021]
RATINGS = [0.0, 1.0, 7.25, 8.5, 8.6, 8.7, 8.8, 9.1, 10.0]
VOTES = [0, 0, 7, 9_999, 10_000, 10_000, 25_000, 2**31 - 1]
EDGE_CASE_FIELDS = [
    "",
    "\\N",
    "19x4",
    "7,5",
    "NaN",
    "1e999",
    "2147483648",
    "+95",
    "007",
    " 7 ",
    ",",
    "٣",
]

CREW_POOL_SIZE = 8


def write_catalog(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a catalog directory from the given tables. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    random = Random(seed)
    factories = {
        "titles": _random_title,
        "ratings": _random_rating,
        "crew": _random_crew,
        "people": _random_person,
    }
    tables = {"rating_updates": _generate_rating_updates(random)}
    for layout in LAYOUTS:
        make_record, ids = factories[layout.name], (
            PERSON_IDS if layout.key == "nconst" else TITLE_IDS
        )
        sampled_ids = (
            random.sample(ids, len(ids) * 9 // 10)
            + random.choices(ids, k=30)
            + [ids[0]] * 5
        )
        records = [make_record(random, key) for key in sampled_ids]
        tables[layout.name] = records + random.choices(records, k=20)
        raw_records = [make_record(random, key) for key in random.choices(ids, k=200)]
        tables[layout.line_table] = _generate_raw_lines(random, layout, raw_records)
    large_crew_pool = PERSON_IDS[:60]
    for tconst in TITLE_IDS[1:5]:
        tables["crew"].append(
            (
                tconst,
                random.sample(large_crew_pool, 30),
                random.sample(large_crew_pool, 45),
            )
        )
    tables["crew"].append(("tt-solo", ["nm-alone"], ["nm-alone"]))
    return tables


def _random_list(random: Random, items: list[str], max_length: int) -> list[str] | None:
    return (
        None
        if random.random() < 0.1
        else random.choices(items, k=random.randint(0, max_length))
    )


def _random_title(random: Random, tconst: str) -> tuple:
    names = random.choices(NAMES, k=2)
    years = random.choices(YEARS + [None], k=2)
    is_adult = random.choice([0, 0, 1, 7])
    runtime = random.choice([None, 0, -3, 90, 2**31 - 1])
    return (
        tconst,
        random.choice(TYPES),
        *names,
        is_adult,
        *years,
        runtime,
        _random_list(random, GENRES, 4),
    )


def _random_rating(random: Random, tconst: str) -> tuple:
    return tconst, random.choice(RATINGS), random.choice(VOTES)


def _random_crew(random: Random, tconst: str) -> tuple:
    start = random.randrange(0, len(PERSON_IDS), CREW_POOL_SIZE)
    crew_pool = PERSON_IDS[start : start + CREW_POOL_SIZE + (start % 3 > 0)]
    return (
        tconst,
        _random_list(random, crew_pool, 2),
        _random_list(random, crew_pool, 3),
    )


def _random_person(random: Random, nconst: str) -> tuple:
    array_fields = _random_list(random, ["writer", "director", ""], 2), _random_list(
        random, TITLE_IDS, 3
    )
    return nconst, random.choice(NAMES), *random.choices(YEARS, k=2), *array_fields


def _generate_raw_lines(
    random: Random, layout: TableLayout, records: list[tuple]
) -> list[tuple]:
    def format_field(value) -> str:
        if isinstance(value, list):
            return ",".join(value) + ","
        return "\\N" if value is None else str(value)

    def corrupt_line(line: str) -> str:
        fields = line.split("\t")
        fields[random.randrange(len(fields))] = random.choice(EDGE_CASE_FIELDS)
        mutated = "\t".join(fields)
        return random.choice(
            [
                line,
                mutated,
                mutated,
                mutated,
                line + "\t\t",
                line + "\tx",
                line[:6],
                "",
                "\t",
            ]
        )

    header = "\t".join(layout.columns)
    clean_lines = ["\t".join(map(format_field, record)) for record in records]
    files = {
        "plain.tsv": clean_lines[:60] + clean_lines[:3],
        "with header & odd=name%20+.tsv": [header, *clean_lines[60:110]],
        "only-header.tsv": [header],
        "late-header.tsv": [clean_lines[110], header],
        "007": [header, header, *map(corrupt_line, clean_lines[111:])],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    numbered_lines = [(3 * index, *line) for index, line in enumerate(lines)]
    return random.sample(numbered_lines, len(numbered_lines))


def _generate_rating_updates(random: Random) -> list[tuple]:
    """Generate bursts with tied timestamps and exact 30-minute gaps, including in a DST gap."""
    start_times = [
        datetime(2025, 1, 31, 22),
        datetime(2025, 3, 9, 1),
        datetime(2025, 4, 30, 23),
    ]
    updates = []
    for update_id in random.sample(range(10_000), 600):
        tconst = random.choice(
            [TITLE_IDS[0], *random.choices(TITLE_IDS[-30:] + ["tt-new"], k=2)]
        )
        offset = timedelta(
            minutes=15 * random.randrange(14), microseconds=random.random() < 0.2
        )
        updated_at = random.choice(start_times) + offset
        delay = timedelta(days=random.choice([0, 0, 0, 0, -1, 20, 120]))
        updates.append(
            (update_id, *_random_rating(random, tconst), updated_at, updated_at + delay)
        )
    return updates + random.choices(updates, k=60)
