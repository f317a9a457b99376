"""Link-building (outreach) reports over the domain status log.

Each log row is one status change of a target domain, made by the
account (owner) working on it: (id_domain, id_account, old_status,
new_status, dt_created). Ownership episodes are the runs of rows of one
domain with the same owner; they are numbered per (domain, day) and
stitched across days, so a domain with a very long log is not sorted in
one task. Domain-level flags are one grouped aggregate joined back, not
self-joins of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.joins import attach_scalar
from tidemart.operators.windows import number_episodes_by_bucket

# Status codes of the outreach workflow: domain lost, rejected without and with
# a contact attempt (easy and hard rejection), and closed won (a link was placed).
LOST_STATUS = 40
EASY_REJECT_STATUS = 32
HARD_REJECT_STATUS = 35
CLOSED_WON_STATUS = 36

LOG_ORDER = ["dt_created", "id"]


def domain_flags(log: DataFrame) -> DataFrame:
    """Per domain: ever lost, ever rejected (easy or hard), ever easily and ever hard rejected, as 0/1."""
    def ever(cond):
        return F.max(F.when(cond, 1).otherwise(0))

    s = F.col("new_status")
    return log.groupBy("id_domain").agg(
        ever(s == LOST_STATUS).alias("domain_lost_status"),
        ever(s.isin(EASY_REJECT_STATUS, HARD_REJECT_STATUS)).alias("domain_rejected_status"),
        ever(s == EASY_REJECT_STATUS).alias("domain_easy_reject"),
        ever(s == HARD_REJECT_STATUS).alias("domain_hard_reject"))


def ownership_summary(log: DataFrame) -> DataFrame:
    """Per (domain, owner): the owner's latest episode on the domain.

    Columns: the episode number, status when the episode began (old
    status of its first change) and where it ended (new status of its
    last change), first and last change time, ``days_processing`` (whole
    days between them; 0 counts as 1), the domain's lost and rejected
    flags and how many owners have worked on the domain.
    """
    e = number_episodes_by_bucket(log, ["id_domain"], LOG_ORDER, "id_account")
    order = F.struct(*[F.col(c) for c in LOG_ORDER])
    episodes = e.groupBy("id_domain", "id_account", "episode").agg(
        F.min_by("old_status", order).alias("first_status_in_work"),
        F.max_by("new_status", order).alias("last_status_in_work"),
        F.min("dt_created").alias("date_min"), F.max("dt_created").alias("date_max"))
    latest = episodes.groupBy("id_domain", "id_account").agg(F.max_by(F.struct("*"), "episode").alias("_e")) \
        .select("_e.*")
    days = F.datediff(F.col("date_max"), F.col("date_min"))
    latest = latest.withColumn("days_processing", F.when(days == 0, 1).otherwise(days))
    owners = latest.groupBy("id_domain").agg(F.count_distinct("id_account").alias("num_account_work_w_domain"))
    return (latest.join(domain_flags(log), ["id_domain"], "left").join(owners, ["id_domain"], "left")
            .select("id_domain", "id_account", "episode", "first_status_in_work", "last_status_in_work", "date_min",
                    "date_max", "days_processing", "domain_lost_status", "domain_rejected_status",
                    "num_account_work_w_domain"))


def link_report(links: DataFrame, domains: DataFrame, log: DataFrame) -> DataFrame:
    """Links of open pay periods and of the last closed one, with what became of their domain.

    A link carries the latest spell of its own agent on its domain: the
    status before and after, the days it took (at least 1) and whether the
    domain was ever lost or rejected. These are NULL if the agent never had
    the domain. ``agents`` counts all who did.
    """
    last_closed = links.where("period_closed").agg(F.max("period_id").alias("_last"))
    recent = attach_scalar(links, last_closed).where(~F.col("period_closed") | (F.col("period_id") == F.col("_last")))
    spells = ownership_summary(log).select(
        F.col("id_domain").alias("domain_id"), F.col("id_account").alias("account_id"), F.col("first_status_in_work").alias("first_status"),
        F.col("last_status_in_work").alias("last_status"), F.col("days_processing").alias("days_held"),
        (F.col("domain_lost_status") == 1).alias("lost"), (F.col("domain_rejected_status") == 1).alias("rejected"))
    agents = log.groupBy(F.col("id_domain").alias("domain_id")).agg(F.count_distinct("id_account").alias("agents"))
    return (recent.join(domains, "domain_id", "left").join(spells, ["domain_id", "account_id"], "left").join(agents, "domain_id", "left")
            .fillna(0, ["agents"])
            .select("link_id", "period_id", "period_closed", "domain_id", "domain", "domain_status", "account_id", "donor_url", "created_at",
                    "deleted_at", "first_status", "last_status", "days_held", "lost", "rejected", "agents"))


def closed_won_links(domains: DataFrame, links: DataFrame) -> DataFrame:
    """For each domain now closed won: its live link placed by the current owner on the domain's last day."""
    won = domains.where(F.col("id_status") == CLOSED_WON_STATUS).select(
        F.col("id").alias("id_domain"), "id_account", "last_dt")
    live = links.where(F.col("date_deleted").isNull()).select(
        "id_domain", "id_account", F.col("created").alias("last_dt"), F.col("id").alias("closed_won_link_id"),
        F.col("donor_url").alias("closed_won_link_url"))
    return won.join(live, ["id_domain", "id_account", "last_dt"], "left").drop("last_dt").distinct()


def status_funnel(log: DataFrame, domains: DataFrame, links: DataFrame) -> DataFrame:
    """Every status change with the domain's lost/rejected flags and, for won domains, the winning link.

    The winning link belongs to the domain's current owner, so it is
    attached through the domain record, not the changing account.
    """
    current = domains.select(F.col("id").alias("id_domain"), F.col("id_account").alias("current_account"),
                             F.col("id_status").alias("last_domain_status"))
    won = closed_won_links(domains, links).withColumnRenamed("id_account", "current_account")
    return (log.join(current, ["id_domain"], "left")
            .join(domain_flags(log), ["id_domain"], "left")
            .join(won, ["id_domain", "current_account"], "left")
            .select("id_domain", "id", "dt_created", "id_account", "old_status", "new_status", "current_account",
                    "last_domain_status", "domain_lost_status", "domain_rejected_status", "domain_easy_reject",
                    "domain_hard_reject", "closed_won_link_id", "closed_won_link_url"))


def checks_per_agent(bulk: DataFrame, plugin: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily site checks per person: bulk checks from a counter table plus single checks from an event log.

    ``bulk``: (id_account, day, checks); ``plugin``: one row per check
    event (id_account, event_time). Both are summed per (account, day)
    and joined to the account names.
    """
    b = bulk.groupBy("id_account", F.col("day").cast("date").alias("day")).agg(F.sum("checks").alias("bulk_checks"))
    p = plugin.groupBy("id_account", F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("plugin_checks"))
    both = b.join(p, ["id_account", "day"], "full").fillna(0, subset=["bulk_checks", "plugin_checks"])
    names = accounts.select(F.col("id").alias("id_account"), F.col("name").alias("account_name"))
    return both.join(names, ["id_account"], "left").withColumn(
        "checks", F.col("bulk_checks") + F.col("plugin_checks"))


def state_from_audit_log(entities: DataFrame, log: DataFrame) -> DataFrame:
    """Per entity: the last deletion time and the last team change with its old and new team.

    ``log`` rows are (id_entity, action, changed_at, old_value,
    new_value) with actions ``delete`` and ``team``; both picks are
    grouped ``max``/``max_by``, so long histories reduce map-side.
    """
    g = log.groupBy("id_entity").agg(
        F.max(F.when(F.col("action") == "delete", F.col("changed_at"))).alias("deleted_at"),
        F.max_by(F.when(F.col("action") == "team", F.struct("changed_at", "old_value", "new_value")),
                 F.when(F.col("action") == "team", F.col("changed_at"))).alias("_t"))
    out = entities.withColumnRenamed("id", "id_entity").join(g, ["id_entity"], "left")
    return out.select(*[c for c in out.columns if c != "_t"], F.col("_t.changed_at").alias("team_changed_at"),
                      F.col("_t.old_value").alias("old_team"), F.col("_t.new_value").alias("new_team"))
