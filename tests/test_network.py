"""Tests for the network analyses against brute-force computations over all pairs of people."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from reelyard.network import blocks, jobs, sql, stragglers
from reelyard.network.communities import (
    crew_communities,
    merge_communities,
    with_community,
)
from reelyard.network.core import collaboration_core
from reelyard.network.distance import collaboration_distance
from reelyard.network.groups import collaboration_groups
from reelyard.network.influence import crew_influence
from reelyard.network.teams import find_repeat_collaborators
from reelyard.operators import partitioned
from reelyard.plans.credits import explode_crew_members
from reelyard.plans.sql import CREDITS
from reelyard.sources.schemas import CREW
from tests.catalogs import write_catalog
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_queries,
    rows,
    run_sql,
    measure_shuffle_bytes,
    table,
)


@pytest.fixture(scope="module")
def troupes_dir(spark, tmp_path_factory):
    """Write a catalog of overlapping groups whose members share titles in teams of 1 to 12."""
    rng, crew = Random(5), []
    for i in range(90):
        start = rng.randrange(0, 70, 10)
        group = [f"n{member}" for member in range(start, start + 12)]
        people = rng.sample(group, rng.randint(1, 12))
        crew.append((f"t{i}", people[:4], people[3:]))
    ratings = [(f"t{i}", rng.randint(1, 10), 1) for i in range(0, 90, 2)]
    return write_catalog(
        tmp_path_factory.mktemp("troupes"), {"crew": crew, "ratings": ratings}
    )


def load_teams(data_dir):
    teams = defaultdict(set)
    for nconst, tconst in run_sql(data_dir, f"FROM {CREDITS}"):
        teams[tconst].add(nconst)
    return list(teams.values())


def compute_k_core(teams, min_degree):
    neighbors = defaultdict(set)
    for team in teams:
        for person in team:
            neighbors[person] |= team - {person}
    core = set(neighbors)
    while low_degree := {
        person for person in core if len(neighbors[person] & core) < min_degree
    }:
        core -= low_degree
    return [
        (person, len(neighbors[person] & core), len(neighbors[person]))
        for person in core
    ]


def assert_influence(result_df, teams):
    people = sorted(set().union(*teams))
    actual = {row.nconst: row for row in result_df.collect()}
    assert sorted(actual) == people
    if not people:
        return
    index = {nconst: i for i, nconst in enumerate(people)}
    credits = [(index[nconst], i) for i, team in enumerate(teams) for nconst in team]
    person_idx, team_idx = np.array(credits).T
    title_counts = np.bincount(person_idx)
    team_sizes = np.bincount(team_idx)
    influence = np.ones(len(people))
    for _ in range(150):
        title_scores = np.bincount(team_idx, (influence / title_counts)[person_idx])
        influence = 0.15 + 0.85 * np.bincount(
            person_idx, (title_scores / team_sizes)[team_idx]
        )
    assert [actual[nconst].title_count for nconst in people] == list(title_counts)
    assert [actual[nconst].influence for nconst in people] == pytest.approx(
        influence, rel=0.01
    )


def test_k_core(spark, data_dir):
    assert_same_rows(
        jobs.collaboration_core(spark, data_dir),
        compute_k_core(load_teams(data_dir), 5),
    )


def test_k_core_degrees_are_independent_of_team_size_threshold(
    spark, troupes_dir, odd_dir
):
    for catalog_dir in (troupes_dir, odd_dir):
        core_df = jobs.collaboration_core(spark, catalog_dir, min_links=3, small_team=3)
        assert_same_rows(core_df, compute_k_core(load_teams(catalog_dir), 3))


def test_k_core_peeling_removes_entire_dangling_path(spark):
    teams = ["abc", "cd", "de", "ef"]
    crew = table(spark, CREW.schema, [(team, list(team), None) for team in teams])
    assert_same_rows(
        collaboration_core(crew, min_links=2), [("a", 2, 2), ("b", 2, 2), ("c", 2, 3)]
    )


def generate_random_teams(num_titles, num_people):
    rng = Random(3)
    people = [f"n{i}" for i in range(num_people)]
    return [rng.sample(people, 6) for _ in range(num_titles)]


def create_crew_df(spark, teams):
    return table(
        spark, CREW.schema, [(f"t{n}", team, None) for n, team in enumerate(teams)]
    )


def test_peeling_dangling_path_does_not_reshuffle_edges(spark):
    def measure_k_core_shuffle(teams):
        expected = compute_k_core(map(set, teams), 2)
        crew = create_crew_df(spark, teams)
        return measure_shuffle_bytes(
            spark, lambda: assert_same_rows(collaboration_core(crew, 2), expected)
        )

    teams = generate_random_teams(3000, 2000)
    path = ["n0", *"abcd"]
    assert measure_k_core_shuffle(
        teams + [path[n : n + 2] for n in range(4)]
    ) < 1.2 * measure_k_core_shuffle(teams)


@pytest.mark.parametrize("small_team", [0, 7])
def test_pairs_are_independent_of_team_size_threshold(spark, troupes_dir, small_team):
    for job, query in [
        (jobs.director_writer_pairs, sql.DIRECTOR_WRITER_PAIRS),
        (jobs.similar_filmographies, sql.SIMILAR_FILMOGRAPHIES),
    ]:
        assert len(run_sql(troupes_dir, query)) > 50
        assert_matches_sql(
            job(spark, troupes_dir, small_team=small_team), troupes_dir, query
        )


def test_very_large_team_is_counted_without_pair_expansion(spark, tmp_path):
    people = [f"n{i}" for i in range(30_000)]
    crew = [("epic", people, people)] + [
        (f"t{n}", ["n0"], ["n1", "guest"]) for n in range(4)
    ]
    catalog_dir = write_catalog(tmp_path, {"crew": crew})
    degree_counts = (
        jobs.collaboration_core(spark, catalog_dir)
        .groupBy("core_links", "all_links")
        .count()
    )
    assert_same_rows(degree_counts, [(29_999, 29_999, 29_998), (29_999, 30_000, 2)])
    expected_pairs = [("n0", "n1", 5, None), ("n0", "guest", 4, None)]
    assert_same_rows(jobs.director_writer_pairs(spark, catalog_dir), expected_pairs)
    assert rows(jobs.similar_filmographies(spark, catalog_dir)) == [
        ("n0", "n1", 5, 1.0)
    ]


def test_large_teams_overlapping_in_a_grid_avoid_pair_expansion(spark, tmp_path):
    size, teams = 101, defaultdict(list)
    for row, column in np.ndindex(size, size):
        for tconst in (
            f"row{row}",
            f"column{column}",
            f"diagonal{(row + column) % size}",
        ):
            teams[tconst].append(f"n{row}-{column}")
    catalog_dir = write_catalog(
        tmp_path, {"crew": [(tconst, team, team) for tconst, team in teams.items()]}
    )
    with executed_queries(spark) as queries:
        assert rows(jobs.director_writer_pairs(spark, catalog_dir)) == []
        assert rows(jobs.similar_filmographies(spark, catalog_dir, min_titles=3)) == []
        degree_counts = (
            jobs.collaboration_core(spark, catalog_dir)
            .groupBy("core_links", "all_links")
            .count()
        )
        assert rows(degree_counts) == [(300, 300, size**2)]
    credit_count = 2 * 3 * size**2
    assert max(query.most_rows for query in queries) == credit_count


def test_finds_repeat_collaborators_in_skewed_data(spark):
    rng = Random(8)

    def sample_skewed_id(size):
        return int(rng.paretovariate(0.5)) % size

    left, right = (
        {(sample_skewed_id(60), sample_skewed_id(40)) for _ in range(900)}
        for _ in range(2)
    )
    shared_counts = Counter(
        (a, b)
        for a, title_a in left
        for b, title_b in right
        if title_a == title_b and a != b
    )
    result_df = find_repeat_collaborators(
        *(table(spark, "id int, tconst int", side) for side in (left, right))
    )
    assert set(rows(result_df)) == {
        pair for pair, count in shared_counts.items() if count > 1
    }


def test_crew_rows_with_same_title_form_one_component(spark):
    records = [
        ("t", ["c"], None),
        ("t", None, ["b"]),
        ("t", [], ["d"]),
        ("u", ["a"], ["a"]),
    ]
    groups = collaboration_groups(table(spark, CREW.schema, records))
    assert_same_rows(
        groups, [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]
    )


def test_distance_from_explicit_origin(spark):
    chain = [(f"t{step}", [f"n{step}"], [f"n{step + 1}"]) for step in range(7)]
    crew = table(spark, CREW.schema, [*chain, ("solo", ["alone"], None)])
    expected = [(f"n{step}", "n0", step) for step in range(8)] + [("alone", "n0", None)]
    assert_same_rows(collaboration_distance(crew, origin="n0"), expected)
    assert {
        row.distance for row in collaboration_distance(crew, "nobody").collect()
    } == {None}


def test_influence(spark, data_dir):
    assert_influence(jobs.crew_influence(spark, data_dir), load_teams(data_dir))


def test_pagerank_iterations_shuffle_scores_but_not_credits(spark):
    teams = generate_random_teams(10_000, 1000)
    crew = create_crew_df(spark, teams)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_influence(crew_influence(crew), teams)
    )
    assert shuffle_bytes < 40 * sum(map(len, teams))


def test_influence_when_large_team_spans_multiple_blocks(spark, monkeypatch):
    teams = [
        *generate_random_teams(100, 300),
        [f"n{i}" for i in range(200, 400)],
        ["alone"],
    ]
    crew = create_crew_df(spark, teams)
    single_block_rows = rows(crew_influence(crew))
    monkeypatch.setattr(blocks, "CREDITS_PER_BLOCK", 600)
    result_df = crew_influence(crew.union(crew))
    assert_influence(result_df, teams)
    assert_same_rows(result_df, single_block_rows)


def test_iterative_jobs_give_same_results_on_prepartitioned_credits(
    spark, troupes_dir, monkeypatch
):
    monkeypatch.setattr(partitioned, "MIN_ROWS", 1)
    assert_influence(jobs.crew_influence(spark, troupes_dir), load_teams(troupes_dir))
    distances = jobs.collaboration_distance(spark, troupes_dir)
    assert_matches_sql(distances, troupes_dir, sql.COLLABORATION_DISTANCE)


def test_communities_cover_all_people_and_most_collaborations(spark, data_dir):
    teams = load_teams(data_dir)
    results = jobs.crew_communities(spark, data_dir).collect()
    community = {row.nconst: row.community_id for row in results}
    sizes = Counter(community.values())
    assert sorted(row.nconst for row in results) == sorted(set().union(*teams))
    for row in results:
        assert community[row.community_id] == row.community_id <= row.nconst
        assert row.community_size == sizes[row.community_id] < len(results) / 2
        assert 0.5 < row.cohesion <= 1
    pairs = (
        pair for team in teams if len(team) <= 10 for pair in combinations(team, 2)
    )
    same_community = [community[a] == community[b] for a, b in pairs]
    assert sum(same_community) >= 0.7 * len(same_community)
    # For each credit, the fraction of teammates in the same community, including on large teams.
    fractions = [
        (member_count - 1) / (len(team) - 1)
        for team in teams
        if len(team) > 1
        for member_count in Counter(map(community.get, team)).values()
        for _ in range(member_count)
    ]
    assert sum(fractions) >= 0.6 * len(fractions)


def test_hub_node_does_not_merge_communities(spark):
    rng, records = Random(2), []
    for group in "abcdef":
        for i in range(30):
            writers = rng.sample([f"{group}{member}" for member in range(6)], 3)
            records.append((f"{group}-{i}", ["house"] if i % 3 == 0 else [], writers))
    crew = table(spark, CREW.schema, records)
    results = rows(crew_communities(crew))
    assert all(
        nconst[0] == community[0]
        for nconst, community, *_ in results
        if nconst != "house"
    )
    assert_same_rows(crew_communities(crew.union(crew).repartition(5)), results)


def test_hub_node_merges_neighbors_without_one_pass_per_neighbor(spark, monkeypatch):
    rng, teams = Random(4), [["house"]]
    for person in (f"n{i}" for i in range(40)):
        teams += [[person]] * rng.randint(1, 2) + [[person, "house"]] * rng.randint(
            2, 3
        )
    credits = explode_crew_members(create_crew_df(spark, teams))

    def run_merge(max_passes=None):
        partition = merge_communities(credits, max_passes)
        people = with_community(credits.select("nconst").distinct(), partition)
        return len(partition.passes), sorted(rows(people))

    baseline_passes, expected = run_merge(max_passes=100)
    num_passes, actual = run_merge()
    assert actual == expected and num_passes <= baseline_passes - 2
    monkeypatch.setattr(stragglers, "MAX_LINKS", 86)
    assert run_merge()[1] == expected
