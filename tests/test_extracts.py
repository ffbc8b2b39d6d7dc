from reelyard.extracts import jobs
from tests.catalogs import write_catalog
from tests.support import assert_same_rows, title


def test_weighted_mean_includes_duplicate_rows_from_both_tables(spark, tmp_path):
    titles = [title("twice", 1999)] * 2 + [title("once", 1991)]
    ratings = [
        ("twice", 8.0, 10),
        ("twice", 8.0, 10),
        ("twice", 2.0, 5),
        ("once", 5.0, 50),
    ]
    catalog_dir = write_catalog(tmp_path, {"titles": titles, "ratings": ratings})
    expected_rating = (2 * (80 + 80 + 10) + 250) / 100
    assert_same_rows(
        jobs.type_decade_ratings(spark, catalog_dir),
        [("movie", 1990, 7, 100, expected_rating)],
    )
