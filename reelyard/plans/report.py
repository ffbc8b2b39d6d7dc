"""End-to-end report of the four main analyses, from raw text files to a table and printed output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.plans.genres import genre_growth, top_genres_by_decade
from reelyard.plans.leaderboards import prolific_crew, top_directors
from reelyard.sources.loading import load_catalog
from reelyard.storage.folders import write_table

# Maps each analysis to its section heading and value format spec, in display order.
SECTIONS = {
    "genre_growth": ("Genres that grew most", "+.0f"),
    "top_genres_by_decade": ("Best genres of each decade", ".4f"),
    "top_directors": ("Best directors", ".4f"),
    "prolific_crew": ("Most prolific directors and writers", ".0f"),
}


def catalog_report(
    titles: DataFrame, ratings: DataFrame, crew: DataFrame, people: DataFrame
) -> DataFrame:
    """Run the four analyses with default parameters and union the results.

    Returns `analysis`, `decade`, `rank`, `label` and `value`.
    """

    def build_section(
        analysis: str, df: DataFrame, label_col: str, value_col: str
    ) -> DataFrame:
        decade = F.col("decade") if "decade" in df.columns else F.lit(None).cast("int")
        return df.select(
            F.lit(analysis).alias("analysis"),
            decade.alias("decade"),
            "rank",
            F.col(label_col).alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )

    top_genres = top_genres_by_decade(titles, ratings)
    return (
        build_section("genre_growth", genre_growth(titles), "genre", "growth")
        .union(build_section("top_genres_by_decade", top_genres, "genre", "rating"))
        .union(
            build_section(
                "top_directors", top_directors(people, ratings, crew), "name", "rating"
            )
        )
        .union(
            build_section(
                "prolific_crew",
                prolific_crew(titles, people, crew),
                "name",
                "title_count",
            )
        )
    )


def format_report(report: DataFrame) -> str:
    """Format the report as text.

    Collecting to the driver is safe because the report holds only top-k results, a few dozen rows
    regardless of input size.
    """
    rows = sorted(report.collect(), key=lambda row: (row.decade or 0, row.rank))
    lines = []
    for analysis, (heading, value_format) in SECTIONS.items():
        lines.append(heading)
        for row in (row for row in rows if row.analysis == analysis):
            decade = "" if row.decade is None else f"{row.decade}s"
            value = "no votes" if row.value is None else format(row.value, value_format)
            lines.append(f"  {decade}{row.rank:>3}. {row.label} ({value})")
    return "\n".join(lines)


def run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = True,
    header: bool = False,
) -> DataFrame:
    """Load the four inputs from `input_dir`, then write the report to `output_dir` and print it.

    The raw text is parsed once into typed tables stored alongside the report, so the analyses read
    only the columns they need. See `load_table` for `strict` and `header`.
    """
    catalog = load_catalog(spark, input_dir, output_dir, strict, header)
    report = catalog_report(
        catalog.titles, catalog.ratings, catalog.crew, catalog.people
    )
    saved_report = write_table(report, f"{output_dir}/report")
    print(format_report(saved_report))
    return saved_report
