"""Apply the category filter for all categories at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    sequence,
    split,
    substr,
)

from passagemill.functions.text import clean_text
from passagemill.plans.scratch import materialize
from passagemill.plans.skew import skew_join


def category_codes(categories: Column | str) -> Column:
    """Split a ``categories`` string into an array of distinct codes."""
    return array_distinct(array_remove(split(clean_text(categories), " "), ""))


def match_all_categories(papers: DataFrame) -> DataFrame:
    """Return one row per paper and matching ``category``; ``listed`` flags exact code matches.

    The categories are the codes that occur in the papers. Codes contain no whitespace, so a code is
    a substring of a ``categories`` value if and only if it is a substring of one of its codes.
    This allows the substring match to run as equi-joins on the distinct values and codes.
    """
    category_strings = papers.select("categories").distinct()
    codes = materialize(
        category_strings.withColumn("code", explode(category_codes("categories")))
    )
    substring_codes = _find_substring_codes(codes.select("code").distinct())
    matches = (
        skew_join(codes, substring_codes, "code", how="inner")
        .groupBy("categories", "category")
        .agg(bool_or(col("code") == col("category")).alias("listed"))
    )
    return skew_join(papers, matches, "categories", how="inner")


def count_by_category(matched: DataFrame) -> DataFrame:
    """Count exact matches, all matches and distinct ids per ``match_all_categories`` category."""
    return matched.groupBy("category").agg(
        count_if("listed").alias("n_listed"),
        count("*").alias("n_matched"),
        count_distinct("id").alias("n_ids"),
    )


def _find_substring_codes(codes: DataFrame) -> DataFrame:
    """Pair each ``code`` with the codes it contains, testing substrings of each code length."""
    lengths = codes.agg(collect_set(length("code"))).scalar()
    last_start = length("code") - col("length") + 1
    substrings = (
        codes.withColumn("lengths", lengths)
        .select("code", explode("lengths").alias("length"))
        .where(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("code", substr("code", "start", "length").alias("category"))
        .distinct()
    )
    return skew_join(substrings, codes.toDF("category"), "category", how="left_semi")
