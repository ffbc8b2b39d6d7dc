"""Recommends writers that a director has not yet worked with.

Most new collaborations form within a small community of the historical network. Writers in the
director's community therefore rank ahead of all others, and each group is ordered by recent output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.defaults import CUTOFF_YEAR
from reelyard.models.candidates import top_k_candidates
from reelyard.network.communities import merge_communities, with_community
from reelyard.operators.joins import lookup_join
from reelyard.operators.unions import union_all
from reelyard.plans.credits import (
    WRITER,
    split_by_role,
    explode_crew_members,
    mentions,
    deduplicate_crew,
)
from reelyard.plans.titles import get_title_years
from reelyard.storage.scratch import materialize

# Three merge passes yield communities about the size of a group of regular collaborators.
COMMUNITY_PASSES = 3

# Half-life of a title's contribution to a writer's recency score.
HALF_LIFE_YEARS = 10

# Key of the candidate pool containing all writers. Other pools are keyed by community.
GLOBAL_GROUP = "everyone"


class WriterRecommender:
    """A recommender trained on titles before `cutoff_year` and evaluated on the remaining titles.

    A director's candidates are all writers in the training period, excluding the director and the
    writers of any training title they directed.
    """

    def __init__(
        self, titles: DataFrame, crew: DataFrame, cutoff_year: int = CUTOFF_YEAR
    ):
        title_age = cutoff_year - F.col("start_year").cast("bigint")
        crew_with_year = materialize(
            lookup_join(deduplicate_crew(crew), get_title_years(titles), "tconst")
        )
        self._past_crew = crew_with_year.filter(title_age > 0)
        self._past = mentions(self._past_crew)
        self._later = mentions(crew_with_year.filter(title_age <= 0))
        is_writer = F.col("role") == WRITER
        self._people = materialize(
            self._past.groupBy("nconst").agg(
                F.bool_or(~is_writer).alias("directs"),
                F.count_if(is_writer).alias("written"),
                F.sum(F.when(is_writer, F.pow(0.5, title_age / HALF_LIFE_YEARS))).alias(
                    "recent"
                ),
            )
        )

    def recommend(self, k: int = 10) -> DataFrame:
        """Return up to `k` top candidates for each training-period director, with their `rank`."""
        communities = merge_communities(
            explode_crew_members(self._past_crew), COMMUNITY_PASSES
        )
        people = materialize(with_community(self._people, communities))
        pools = F.array(F.col("leader").cast("string"), F.lit(GLOBAL_GROUP))
        return self._suggest(people, pools, "recent", k)

    def most_prolific(self, k: int = 10) -> DataFrame:
        """Return a baseline: each director's `k` candidates who wrote the most training titles."""
        return self._suggest(self._people, F.array(F.lit(GLOBAL_GROUP)), "written", k)

    def count_hits(self, **recommendations: DataFrame) -> DataFrame:
        """Count, per named method, the directors who later worked with a recommended writer."""
        combined = union_all(
            df.withColumn("method", F.lit(name)) for name, df in recommendations.items()
        )
        director_credits, writer_credits = split_by_role(self._later)
        candidate_hits = lookup_join(director_credits, combined, "director_id")
        hits = lookup_join(
            candidate_hits, writer_credits, ["writer_id", "tconst"], "left_semi"
        )
        counts = (
            F.count_if(F.col("method") == name).alias(f"{name}_hits")
            for name in recommendations
        )
        return hits.select("method", "director_id").distinct().agg(*counts)

    def _suggest(
        self, people: DataFrame, pools: Column, score_col: str, k: int
    ) -> DataFrame:
        pool_members = people.select(
            "*", F.posexplode(pools).alias("preference", "pool")
        )
        directors = pool_members.filter("directs").select(
            "nconst", "pool", "preference"
        )
        writers = pool_members.filter(F.col("written") > 0).select(
            "nconst", "pool", score_col
        )
        return top_k_candidates(
            directors.toDF("director_id", "pool", "preference"),
            writers.toDF("writer_id", "pool", "merit"),
            self._past,
            k,
        )
