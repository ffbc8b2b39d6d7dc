"""Tests for the models against exact solutions and on held-out titles."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelyard.models import genre, jobs, reception
from reelyard.models.candidates import top_k_candidates
from reelyard.models.recommendations import WriterRecommender
from reelyard.models.segments import cluster_crew_by_genre
from reelyard.models.traits import aggregate_title_metadata
from reelyard.operators import sizing
from reelyard.plans import sql
from reelyard.plans.titles import get_title_years
from reelyard.sources.catalog import Catalog
from reelyard.sources.schemas import CREW, TITLES
from tests.catalogs import write_catalog
from tests.support import (
    assert_same_rows,
    executed_queries,
    rows,
    run_sql,
    measure_shuffle_bytes,
    table,
    title,
)

OBSERVATIONS_SQL = f"""
SELECT DISTINCT nconst, tconst, {sql.DECADE} || title_type AS cohort, average_rating
FROM (SELECT tconst, min(title_type) title_type, min(start_year) start_year FROM titles GROUP BY 1)
JOIN {sql.DIRECTOR_ITEMS} USING (tconst) JOIN {sql.BEST_RATINGS} USING (tconst)
WHERE cohort IS NOT NULL
"""
RECEPTIONS_SQL = f"""
SELECT tconst, start_year, average_rating, acclaimed
FROM {sql.TITLE_YEARS} LEFT JOIN {sql.BEST_RATINGS} USING (tconst)
LEFT JOIN (SELECT tconst, bool_or({sql.IS_ACCLAIMED}) acclaimed FROM ratings GROUP BY 1)
USING (tconst) WHERE start_year IS NOT NULL
"""
DATED_CREDITS_SQL = f"""
SELECT DISTINCT tconst, role, nconst, start_year < 2020
FROM {sql.MENTIONS} JOIN {sql.TITLE_YEARS} USING (tconst) WHERE start_year IS NOT NULL
"""


def read_evaluation(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/evaluation").first()


def load_genres(data_dir):
    genres = defaultdict(set)
    for tconst, name in run_sql(
        data_dir, f"SELECT tconst, genre FROM {sql.GENRE_ITEMS}"
    ):
        genres[tconst].add(name)
    return genres


def compute_ridge_ratings(data_dir):
    """Compute reference ridge regression ratings by solving the full normal equations."""
    observations = run_sql(data_dir, OBSERVATIONS_SQL)
    effects = {(column, row[column]) for row in observations for column in (0, 2)}
    index = {effect: i for i, effect in enumerate(effects)}
    matrix = 5 * np.eye(len(index))
    target = np.zeros(len(index))
    ratings = defaultdict(list)
    mean = sum(row[3] for row in observations) / max(len(observations), 1)
    for nconst, _, cohort, rating in observations:
        indices = [index[0, nconst], index[2, cohort]]
        matrix[np.ix_(indices, indices)] += 1
        target[indices] += rating - mean
        ratings[nconst].append(rating)
    solution = np.linalg.solve(matrix, target)
    return [
        (
            nconst,
            len(director_ratings),
            np.mean(director_ratings),
            mean + solution[index[0, nconst]],
        )
        for nconst, director_ratings in ratings.items()
    ]


def test_adjusted_director_ratings(spark, data_dir):
    assert_same_rows(
        jobs.adjusted_director_ratings(spark, data_dir), compute_ridge_ratings(data_dir)
    )


def test_director_effects_with_more_than_a_thousand_cohorts(spark, tmp_path):
    ids = range(3000)
    tables = {
        "titles": [
            title(f"t{n}", 1900 + n % 11 * 10, kind=f"kind{n % 101}") for n in ids
        ],
        "ratings": [(f"t{n}", n * n % 10, 1) for n in ids],
        "crew": [(f"t{n}", [f"n{n % 7}", f"n{n // 9}"], None) for n in ids],
    }
    catalog_dir = write_catalog(tmp_path, tables)
    assert_same_rows(
        jobs.adjusted_director_ratings(spark, catalog_dir),
        compute_ridge_ratings(catalog_dir),
    )


def test_rating_predictions(spark, data_dir, sample_dir, tmp_path):
    labels = run_sql(data_dir, RECEPTIONS_SQL)
    results = rows(jobs.predict_title_rating(spark, data_dir, str(tmp_path)))
    holdout = [(tconst, rating) for tconst, year, rating, _ in labels if year >= 2020]
    assert_same_rows([row[:2] for row in results], holdout)
    assert all(0 <= predicted <= 10 for _, _, predicted in results)
    if data_dir == sample_dir:
        baseline = np.mean(
            [row[2] for row in labels if row[1] < 2020 and row[2] is not None]
        )
        actual, predicted = np.array(
            [row[1:] for row in results if row[1] is not None]
        ).T
        rmses = [
            np.sqrt(np.mean((actual - estimate) ** 2))
            for estimate in (predicted, baseline)
        ]
        assert rmses[0] <= 0.75 * rmses[1]
        assert list(read_evaluation(spark, tmp_path)) == pytest.approx(
            [len(actual), *rmses]
        )


def test_acclaim_predictions(spark, data_dir, sample_dir, tmp_path):
    labels = run_sql(data_dir, RECEPTIONS_SQL)
    results = rows(jobs.predict_acclaim(spark, data_dir, str(tmp_path)))
    holdout = [
        (tconst, acclaimed) for tconst, year, _, acclaimed in labels if year >= 2020
    ]
    assert_same_rows([row[:2] for row in results], holdout)
    assert all(0 <= probability <= 1 for _, _, probability in results)
    if data_dir == sample_dir:
        positives, negatives = (
            [row[2] for row in results if row[1] is label] for label in (True, False)
        )
        auc = np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2
        assert auc >= 0.9
        assert read_evaluation(spark, tmp_path).area_under_roc == pytest.approx(auc)


def test_genre_predictions(spark, data_dir, sample_dir, tmp_path):
    genres = load_genres(data_dir)
    years = dict(run_sql(data_dir, f"FROM {sql.TITLE_YEARS}"))
    train_ids = {
        tconst
        for tconst in genres
        if years[tconst] is not None and years[tconst] < 2020
    }
    genre_counts = Counter(name for tconst in train_ids for name in genres[tconst])
    results = rows(jobs.predict_genre(spark, data_dir, str(tmp_path)))
    assert sorted(row[0] for row in results) == sorted(set(years) - train_ids)
    for tconst, has_genre, predicted, hit in results:
        assert predicted in genre_counts and has_genre == (tconst in genres)
        assert hit == (predicted in genres[tconst] if has_genre else None)
    if data_dir == sample_dir:
        ((top_genre, _),) = genre_counts.most_common(1)
        outcomes = [
            (hit, top_genre in genres[tconst])
            for tconst, has_genre, _, hit in results
            if has_genre
        ]
        hit_rates = np.mean(outcomes, axis=0)
        assert hit_rates[0] >= 2 * hit_rates[1]
        assert list(read_evaluation(spark, tmp_path)) == pytest.approx(
            [len(outcomes), *hit_rates]
        )


def test_holdout_ratings_do_not_leak_into_saved_model(spark, odd_dir, tmp_path):
    catalog = Catalog(spark, odd_dir)
    model_dir = str(tmp_path / "model")
    train_titles = get_title_years(catalog.titles).filter("start_year < 2020")
    train_ratings = catalog.ratings.join(
        train_titles, "tconst", "left_semi"
    ).repartition(3)
    train_only_df = reception.predict_title_rating(
        catalog.titles, train_ratings, catalog.crew, model_dir
    )
    expected = rows(train_only_df.select("tconst", "predicted_rating"))

    reception.predict_title_rating(
        catalog.titles, catalog.ratings, catalog.crew, model_dir
    )
    holdout_df = aggregate_title_metadata(catalog.titles).filter("start_year >= 2020")
    scored_df = reception.ReceptionModel(spark, model_dir).predict(
        holdout_df, catalog.crew
    )
    assert_same_rows(scored_df.select("tconst", "prediction"), expected)


def test_holdout_genres_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    catalog = Catalog(spark, odd_dir)
    model_dir = str(tmp_path / "model")
    unmasked_rows = genre.predict_genre(
        catalog.titles, catalog.crew, model_dir
    ).collect()
    expected = {row.tconst: row.predicted_genre for row in unmasked_rows}
    labeled_ids = [row.tconst for row in unmasked_rows if row.has_genre]
    masked_genres = F.when(F.col("tconst").isin(labeled_ids), F.array(F.lit("Hidden")))
    titles = catalog.titles.withColumn("genres", F.coalesce(masked_genres, "genres"))
    masked_df = genre.predict_genre(titles, catalog.crew, model_dir)
    assert dict(rows(masked_df.select("tconst", "predicted_genre"))) == expected


def test_vote_aggregation_partitions_scale_with_vote_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    names = [f"genre{i:02}" for i in range(40)]
    records = [title(name, 2000, [name]) for name in names] + [
        title("twin", 2000, names[-1:])
    ]
    records += [title(f"new{i}", 2024, kind="short") for i in range(100)]
    titles = table(spark, TITLES.schema, records)
    crew = table(
        spark, CREW.schema, [(record[0], ["versatile"], None) for record in records]
    )
    with executed_queries(spark) as queries:
        results = genre.predict_genre(titles, crew, str(tmp_path / "model")).collect()
    assert [row.predicted_genre for row in results] == names[-1:] * 100
    assert re.search(
        r"hashpartitioning\(tconst#\d+, 40\), REPARTITION_BY_NUM", queries[-1].plan
    )


def test_models_return_defaults_without_training_data(spark, tmp_path):
    tables = {"titles": [title("t", 2024, ["Drama"])], "ratings": [("t", 9.0, 20_000)]}
    catalog_dir = write_catalog(tmp_path, tables)
    assert rows(jobs.predict_title_rating(spark, catalog_dir)) == [("t", 9.0, 5.0)]
    assert rows(jobs.predict_genre(spark, catalog_dir)) == [("t", True, None, False)]


def assert_valid_segments(spark, data_dir, tmp_path):
    genres = load_genres(data_dir)
    title_counts = Counter()
    genre_counts = defaultdict(Counter)
    for nconst, tconst in run_sql(data_dir, f"FROM {sql.CREDITS}"):
        title_counts[nconst] += tconst in genres
        genre_counts[nconst].update(genres.get(tconst, ()))
    results = rows(jobs.cluster_crew_by_genre(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        [row[:2] for row in results],
        [item for item in title_counts.items() if item[1] >= 5],
    )
    if not results:
        return
    features = sorted(set().union(*genres.values()))
    profiles = np.array(
        [[genre_counts[row[0]][name] for name in features] for row in results],
        dtype=float,
    )
    profiles /= profiles.sum(axis=1, keepdims=True)
    segment_ids, labels = np.unique([row[2] for row in results], return_inverse=True)
    centroids = np.array(
        [profiles[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(8))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.8 * profiles.var(
        axis=0
    ).sum() * len(labels)
    saved_segments = sorted(rows(spark.read.parquet(f"{tmp_path}/segments")))
    assert [row[:2] for row in saved_segments] == list(
        zip(segment_ids, np.bincount(labels))
    )
    assert np.allclose(
        [[row[2].get(name, 0) for name in features] for row in saved_segments],
        centroids,
    )


def write_career_catalog(output_dir, genres_per_person):
    """Write a catalog in which each person has five titles with the given genres."""
    records = [
        (f"t{n}-{k}", f"n{n}", genres)
        for n, genres in enumerate(genres_per_person)
        for k in range(5)
    ]
    titles = [title(tconst, 2000, genres) for tconst, _, genres in records]
    crew = [(tconst, [nconst], None) for tconst, nconst, _ in records]
    return write_catalog(output_dir, {"titles": titles, "crew": crew})


def test_segments(spark, data_dir, tmp_path):
    assert_valid_segments(spark, data_dir, tmp_path)


def test_clustering_separates_rare_genres_among_over_a_thousand(spark, tmp_path):
    common = [f"common{i}" for i in range(1100)]
    rare = [[f"rare{i % 7}"] for i in range(140)]
    catalog_dir = write_career_catalog(tmp_path, rare + [common] * 21)
    assert_valid_segments(spark, catalog_dir, tmp_path)
    centroids = [
        row.centre for row in spark.read.parquet(f"{tmp_path}/segments").collect()
    ]
    assert sorted(map(len, centroids)) == [1] * 7 + [1100]


def test_fewer_distinct_profiles_than_segments(spark, tmp_path):
    profiles = [[f"genre{i}" for i in range(start, 77, 3)] for start in range(3)]
    results = jobs.cluster_crew_by_genre(
        spark, write_career_catalog(tmp_path, profiles * 2)
    ).collect()
    assert sorted(Counter(row.segment for row in results).values()) == [2, 2, 2]


def test_segments_are_independent_of_input_partitioning(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    expected = rows(cluster_crew_by_genre(catalog.titles, catalog.crew).members)
    repartitioned = cluster_crew_by_genre(
        catalog.titles.repartition(5), catalog.crew.repartition(3)
    )
    assert_same_rows(repartitioned.members, expected)


def test_writer_recommendations(spark, data_dir, sample_dir, tmp_path):
    credits = run_sql(data_dir, DATED_CREDITS_SQL)
    writers_by_title = defaultdict(set)
    title_counts = Counter()
    train_partners = defaultdict(set)
    holdout_partners = defaultdict(set)
    for tconst, role, nconst, is_train in credits:
        if role == "writer":
            writers_by_title[tconst].add(nconst)
            title_counts.update([nconst] * is_train)
    for tconst, role, nconst, is_train in credits:
        if role == "director":
            (train_partners if is_train else holdout_partners)[
                nconst
            ] |= writers_by_title[tconst] | {nconst}
    recommendations = defaultdict(list)
    result_df = jobs.recommend_writers(spark, data_dir, str(tmp_path))
    for director, rank, writer in sorted(rows(result_df)):
        recommendations[director].append(writer)
        assert rank == len(recommendations[director])

    assert set(recommendations) <= set(train_partners)
    ranked_writers = sorted(
        title_counts, key=lambda writer: (-title_counts[writer], writer)
    )
    hits = baseline_hits = 0
    for director, partners in train_partners.items():
        candidates = [writer for writer in ranked_writers if writer not in partners]
        recommended = set(recommendations[director])
        assert recommended <= set(candidates)
        assert (
            len(recommended) == len(recommendations[director]) == len(candidates[:10])
        )
        hits += not holdout_partners[director].isdisjoint(recommended)
        baseline_hits += not holdout_partners[director].isdisjoint(candidates[:10])
    assert tuple(read_evaluation(spark, tmp_path)) == (hits, baseline_hits)
    if data_dir == sample_dir:
        assert hits >= 3 * baseline_hits > 0


@pytest.mark.parametrize("team", [20, 1000])
def test_recommends_lower_ranked_writers_when_top_writers_are_past_collaborators(
    spark, team
):
    writers = [f"w{i:04}" for i in range(1002)]
    records = [
        (f"epic{n}", ["veteran"], writers[n : n + team]) for n in range(0, 1000, team)
    ]
    records.append(("debut", [writers[0]], None))
    records.append(("orphan", None, writers[-2:]))
    crew = table(spark, CREW.schema, records)
    titles = table(
        spark, TITLES.schema, [title(tconst, 2000) for tconst, _, _ in records]
    )
    expected = [("veteran", 1, writers[-2]), ("veteran", 2, writers[-1])]
    expected += [(writers[0], rank, writers[rank]) for rank in range(1, 71)]
    assert_same_rows(WriterRecommender(titles, crew).most_prolific(k=70), expected)


def test_recommender_row_count_is_bounded_by_credits_for_large_crews(spark):
    writers = [f"w{i:04}" for i in range(4100)]
    records = [
        (f"t{n}", [f"d{n}-{k}" for k in range(2000)], writers[: 4000 + n])
        for n in range(10)
    ]
    records.append(("orphan", [], writers))
    crew = table(spark, CREW.schema, records)
    titles = table(
        spark, TITLES.schema, [title(tconst, 2000) for tconst, _, _ in records]
    )
    with executed_queries(spark) as queries:
        results = rows(WriterRecommender(titles, crew).most_prolific(k=2))
    expected = {
        (director, rank, writers[len(title_writers) + rank - 1])
        for _, directors, title_writers in records
        for director in directors
        for rank in (1, 2)
    }
    assert sorted(results) == sorted(expected)
    credit_count = sum(
        len(directors) + len(title_writers) for _, directors, title_writers in records
    )
    assert max(query.most_rows for query in queries) == credit_count


def test_non_candidate_writer_credits_are_not_shuffled(spark):
    directors = table(
        spark, "director_id string, pool string, preference int", [("d", "all", 0)]
    )
    ranking = [(f"w{i}", "all", -i) for i in range(3)]
    writers = table(spark, "writer_id string, pool string, merit int", ranking)
    unrelated_credits = spark.range(0, 120_000, numPartitions=2).selectExpr(
        "string(id div 60) AS tconst", "'writer' AS role", "md5(string(id)) AS nconst"
    )
    shared_credits = [("t", "director", "d"), ("t", "writer", "w0")]
    credits = unrelated_credits.union(
        table(spark, "tconst string, role string, nconst string", shared_credits)
    )

    def assert_top_candidate():
        assert rows(top_k_candidates(directors, writers, credits, 1)) == [
            ("d", 1, "w1")
        ]

    assert measure_shuffle_bytes(spark, assert_top_candidate) < 120_000
