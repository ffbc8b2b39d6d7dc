"""Every job that SQL can state gives the same columns, types and rows as its statement."""

import inspect
from importlib import import_module

import pytest

from reelyard.session import run_concurrently
from tests.support import assert_matches_sql

PACKAGES = ("sources", "plans", "extracts", "maintenance", "streaming", "network")

# The jobs that promise the order of their rows.
ORDERED_JOBS = {
    "best_directors_overall",
    "genre_growth",
    "genre_lists_by_decade",
    "genre_rating_timeline",
    "most_voted_titles",
    "prolific_crew",
    "ranked_ratings",
    "top_directors",
}


def find_jobs_with_sql():
    for package in PACKAGES:
        jobs, statements = (
            import_module(f"reelyard.{package}.{name}") for name in ("jobs", "sql")
        )
        for name, job in inspect.getmembers(jobs, inspect.isfunction):
            is_job = job.__module__ == jobs.__name__ and not name.startswith("_")
            if is_job and hasattr(statements, name.upper()):
                yield pytest.param(job, getattr(statements, name.upper()), id=name)


@pytest.mark.parametrize(("job", "statement"), list(find_jobs_with_sql()))
def test_job_matches_its_statement(
    spark, job, statement, sample_dir, odd_dir, empty_dir
):
    def check(folder):
        try:
            assert_matches_sql(
                job(spark, folder), folder, statement, job.__name__ in ORDERED_JOBS
            )
        except Exception as error:
            error.add_note(f"on the catalogue {folder}")
            raise

    run_concurrently(spark, check, [sample_dir, odd_dir, empty_dir])
