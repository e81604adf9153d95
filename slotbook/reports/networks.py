"""Connected components of schools linked by shared children."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from slotbook.operators.components import component_roots
from slotbook.operators.joins import splittable_join
from slotbook.sources.tables import Source, open_tables


def linked_school_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each school to a connected component, with shared children as the edges.

    Each of a child's schools is linked only to that child's lowest school ID, which avoids
    generating an edge for every pair.
    """
    placements = open_tables(spark, source).child_school.where("school_id IS NOT NULL")
    child_schools = placements.select("person_id", "school_id").dropna()
    min_schools = (
        child_schools.groupBy("person_id")
        .agg(F.min("school_id").alias("anchor"), F.max("school_id").alias("greatest"))
        .where("anchor < greatest")
    )
    edges = splittable_join(child_schools, min_schools, ["person_id"]).select(
        "school_id", "anchor"
    )
    roots = component_roots(edges).toDF("school_id", "group_id")
    non_root_counts = roots.groupBy("group_id").agg(count("*").alias("others"))
    school_groups = (
        placements.select("school_id")
        .distinct()
        .join(roots, "school_id", "left")
        .withColumn("group_id", coalesce("group_id", "school_id"))
    )
    return splittable_join(
        school_groups, non_root_counts, ["group_id"], "left"
    ).selectExpr("school_id", "group_id", "coalesce(others, 0) + 1 AS group_schools")
