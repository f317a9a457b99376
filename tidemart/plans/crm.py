"""Sales CRM views: opportunities with their best activity, and activity counts per support case.

Activities are picked with grouped ``max_by`` over a ranking struct (a
partial aggregate per opportunity), so an opportunity with very many
activities is reduced map-side instead of being sorted in one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.joins import join_any_key

# Activity types counted per case, as (type value, output column).
CASE_ACTIVITY_TYPES = [("email", "emails"), ("call", "calls"), ("task", "tasks"), ("visit", "visits")]


def best_activity(activities: DataFrame, parent: str = "id_opportunity") -> DataFrame:
    """Per parent: the best finished activity, one with a result before one without, then the latest.

    Ties on completion time go to the larger activity id.
    """
    done = activities.where(F.col("is_finished"))
    rank = F.struct(F.col("result").isNotNull().alias("has_result"), F.col("completed_at"), F.col("id"))
    best = done.groupBy(parent).agg(F.max_by(F.struct("id", "type", "result", "completed_at"), rank).alias("_a"))
    return best.select(parent, F.col("_a.id").alias("activity_id"), F.col("_a.type").alias("activity_type"),
                       F.col("_a.result").alias("activity_result"), F.col("_a.completed_at").alias("activity_completed_at"))


def opportunity_view(accounts: DataFrame, opportunities: DataFrame, activities: DataFrame) -> DataFrame:
    """Each opportunity with its account's name and its best finished activity (NULLs when it has none)."""
    acc = accounts.select(F.col("id").alias("id_account"), F.col("name").alias("account_name"))
    opp = opportunities.withColumnRenamed("id", "id_opportunity")
    return (opp.join(acc, ["id_account"], "left")
            .join(best_activity(activities), ["id_opportunity"], "left"))


def case_activity_summary(cases: DataFrame, activities: DataFrame) -> DataFrame:
    """Per case: distinct activities of each counted type, 0 where it has none."""
    a = activities.select("id_case", "id", F.lower(F.trim(F.col("type"))).alias("t"))
    counts = a.groupBy("id_case").agg(*[F.count_distinct(F.when(F.col("t") == t, F.col("id"))).alias(name)
                                        for t, name in CASE_ACTIVITY_TYPES])
    out = cases.withColumnRenamed("id", "id_case").join(counts, ["id_case"], "left")
    return out.fillna(0, subset=[name for _, name in CASE_ACTIVITY_TYPES])


def account_activity(accounts: DataFrame, opportunities: DataFrame, cases: DataFrame, activities: DataFrame) -> DataFrame:
    """Each account with its opportunities and cases and the activities that belong to either.

    An activity that reaches an account both ways counts once for it; one
    that reaches two accounts counts for each.
    """
    owners = [(opportunities, "opportunity_id"), (cases, "case_id")]
    done = F.col("status") == "Finished"
    belonging = join_any_key(activities.select("activity_id", "opportunity_id", "case_id", done.alias("done"), "started_at"),
                             [parent.select(key, "account_id") for parent, key in owners], ["activity_id", "done", "started_at"])
    contacts = belonging.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("activities"), F.count_if("done").alias("finished"),
        F.max(F.when(F.col("done"), F.col("started_at"))).alias("last_finished_at"))
    counts = [parent.groupBy("account_id").agg(F.count(F.lit(1)).alias(name))
              for (parent, _), name in zip(owners, ("opportunities", "cases"), strict=True)]
    out = accounts.select("account_id", "name", "owner_name", "country_code")
    for part in (*counts, contacts):
        out = out.join(part, "account_id", "left")
    return out.fillna(0, ["opportunities", "cases", "activities", "finished"])
