"""Computes degrees of separation with breadth-first search (BFS)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.network.graph import encode_credits
from reelyard.operators.aggregates import count_by
from reelyard.operators.joins import lookup_join
from reelyard.operators.partitioned import prepartitioned
from reelyard.operators.unions import union_all
from reelyard.storage.scratch import store


def collaboration_distance(crew: DataFrame, origin: str | None = None) -> DataFrame:
    """Return each person's shortest-path distance from `origin`, or null if unreachable.

    `origin` defaults to the person with the most titles. The BFS has no depth limit. Credits are
    pre-partitioned, so each level shuffles only the rows it reaches. Whenever half of the remaining
    people have been visited, the credits of those already expanded are pruned.
    """
    credits, encoder = encode_credits(crew)
    people = store(
        encoder.decode(count_by(credits.rows, ["nconst"], "titles"), "nconst"),
        size=F.count("*"),
        busiest=F.min(F.struct(-F.col("titles"), "nconst"))["nconst"],
    )
    origin = people.figures["busiest"] if origin is None else origin
    origin_df = encoder.encode(people.rows.filter(F.col("nconst") == origin), "nconst")
    levels = [origin_df.select("nconst", F.lit(0).alias("distance"))]
    num_unvisited = people.figures["size"]
    while num_found := _expand_bfs_levels(
        credits.rows, levels, enough=num_unvisited / 2
    ):
        expanded = union_all(levels[:-1])
        previous_credits = credits
        credits = store(lookup_join(credits.rows, expanded, "nconst", "left_anti"))
        previous_credits.discard()
        num_unvisited -= num_found
    credits.discard()
    origin_id = F.lit(origin).cast("string").alias("origin_id")
    encoded_people = encoder.encode(
        people.rows.withColumn("id", F.col("nconst")), "nconst"
    )
    distances = encoded_people.join(union_all(levels), "nconst", "left")
    return distances.select(F.col("id").alias("nconst"), origin_id, "distance")


def _expand_bfs_levels(
    credits: DataFrame, levels: list[DataFrame], enough: float
) -> int | None:
    """Append BFS levels to `levels` until more than `enough` new people have been found.

    Returns the number of people found, or None if the search is exhausted.
    """
    num_found = 0
    with (
        prepartitioned(credits, "nconst") as lookup_titles,
        prepartitioned(credits, "tconst") as lookup_people,
    ):
        while num_found <= enough:
            titles = lookup_titles(levels[-1]).select("tconst", "distance").distinct()
            neighbours = (
                lookup_people(titles)
                .groupBy("nconst")
                .agg((F.min("distance") + 1).alias("distance"))
            )
            # Any already visited neighbour of the frontier must be in one of the last two levels.
            frontier = store(
                neighbours.join(union_all(levels[-2:]), "nconst", "left_anti"),
                size=F.count("*"),
            )
            if not frontier.figures["size"]:
                return None
            levels.append(frontier.rows)
            num_found += frontier.figures["size"]
    return num_found
