"""Build the review summary as rows of ``section``, ``rank``, ``label`` and ``n``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.operators.ranking import top_n_rows
from starbasket.sources.tables import literal_table

SUMMARY_SCHEMA = "section string, rank int, label string, n bigint"

# Summary section names: three counts, then two ranked lists.
COUNT_SECTIONS = ("A", "B", "C")
TOP_USERS = "D"
TOP_WORDS = "E"


class ReviewCounts(NamedTuple):
    n_reviews: int = 0
    n_in_year: int = 0
    n_users: int = 0


def build_count_sections(spark: SparkSession, counts: ReviewCounts) -> DataFrame:
    rows = [
        (section, 1, None, n) for section, n in zip(COUNT_SECTIONS, counts, strict=True)
    ]
    return literal_table(spark, rows, SUMMARY_SCHEMA)


def build_ranked_section(
    section: str, label_counts: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` labels by ``n``, breaking ties by ascending ``label``, nulls first."""
    top_labels = top_n_rows(label_counts, [F.desc("n"), "label"], limit)
    return top_labels.select(F.lit(section).alias("section"), "rank", "label", "n")
