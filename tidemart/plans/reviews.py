"""Product reviews: app-store payloads, review pages, and syncing them into a stored table.

Reviews of the two app stores arrive in different payload shapes and
are brought to one schema; a fresh full listing is then applied to the
stored table by key: new reviews are added, changed ones replaced
(keeping locally owned columns such as the linked support ticket), and
reviews no longer listed are kept but flagged deleted. Review pages
embed their reviews as JSON in a script tag, which is cut out with a
regular expression and parsed with ``from_json``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators.aggregates import mode_with_exceptions
from tidemart.operators.joins import bounded_broadcast

APP_STORE = 1
GOOGLE_PLAY = 2

REVIEW_SCHEMA = T.StructType([
    T.StructField("platform_type", T.IntegerType()), T.StructField("review_id", T.StringType()),
    T.StructField("language_code", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("score", T.IntegerType()), T.StructField("review_text", T.StringType()),
    T.StructField("published_date", T.TimestampType()), T.StructField("response_date", T.TimestampType()),
    T.StructField("is_deleted", T.BooleanType()), T.StructField("ticket_id", T.LongType()),
])
REVIEW_KEYS = ["platform_type", "review_id"]
COMPARED = ["country_code", "score", "review_text", "published_date", "response_date", "is_deleted"]

_APP_STORE_PAYLOAD = ("data array<struct<id string, attributes struct<territory string, rating int, title string, "
                      "body string, createdDate string>, responseDate string>>")
_GOOGLE_PLAY_PAYLOAD = "reviews array<struct<reviewId string, score int, content string, at string, repliedAt string>>"


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields])


def normalize_app_store(payloads: DataFrame, territories: DataFrame | None = None, json_col: str = "json") -> DataFrame:
    """App Store review pages to the review schema.

    The text is title, '. ' and body; the territory (three letters) maps to
    a two-letter country code through ``territories`` (alpha3, alpha2),
    else it is kept lower-cased.
    """
    r = payloads.select(F.explode(F.from_json(F.col(json_col), _APP_STORE_PAYLOAD)["data"]).alias("r"))
    rows = r.select(F.col("r.id").alias("review_id"), F.upper(F.col("r.attributes.territory")).alias("_terr"),
                    F.col("r.attributes.rating").alias("score"),
                    F.concat_ws(". ", F.col("r.attributes.title"), F.col("r.attributes.body")).alias("review_text"),
                    F.to_timestamp(F.col("r.attributes.createdDate")).alias("published_date"),
                    F.to_timestamp(F.col("r.responseDate")).alias("response_date"))
    if territories is not None:
        t = bounded_broadcast(territories.select(F.upper("alpha3").alias("_terr"), F.lower("alpha2").alias("_cc")))
        rows = rows.join(t, ["_terr"], "left").withColumn("country_code", F.coalesce("_cc", F.lower("_terr")))
    else:
        rows = rows.withColumn("country_code", F.lower("_terr"))
    return _conform(rows.withColumn("platform_type", F.lit(APP_STORE)).withColumn("language_code", F.lit(None))
                    .withColumn("is_deleted", F.lit(False)).withColumn("ticket_id", F.lit(None)))


def normalize_google_play(payloads: DataFrame, json_col: str = "json", lang_col: str = "lang") -> DataFrame:
    """Google Play review listings (one per language) to the review schema; the language comes with the listing."""
    r = payloads.select(F.col(lang_col).alias("language_code"),
                        F.explode(F.from_json(F.col(json_col), _GOOGLE_PLAY_PAYLOAD)["reviews"]).alias("r"))
    rows = r.select("language_code", F.col("r.reviewId").alias("review_id"), F.col("r.score").alias("score"),
                    F.col("r.content").alias("review_text"), F.to_timestamp(F.col("r.at")).alias("published_date"),
                    F.to_timestamp(F.col("r.repliedAt")).alias("response_date"))
    return _conform(rows.withColumn("platform_type", F.lit(GOOGLE_PLAY)).withColumn("country_code", F.lit(None))
                    .withColumn("is_deleted", F.lit(False)).withColumn("ticket_id", F.lit(None)))


def sync_soft_delete(stored: DataFrame, fresh: DataFrame, keys: Sequence[str] = REVIEW_KEYS,
                     compare: Sequence[str] = COMPARED, carry: Sequence[str] = ("ticket_id",),
                     deleted_col: str = "is_deleted") -> DataFrame:
    """Apply a full fresh listing to a stored table; returns the new table with a ``change`` label per row.

    ``new``: key only in the listing; ``changed``: a compared column
    differs (two NULLs are equal), the listing's row replaces the stored
    one but ``carry`` columns keep their stored values; ``unchanged``;
    ``deleted``: key only in the stored table, kept with ``deleted_col``
    set.
    """
    cols = stored.columns
    o = stored.select(*keys, F.struct(*cols).alias("_o"))
    n = fresh.select(*keys, F.struct(*cols).alias("_n"))
    j = o.join(n, list(keys), "full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))
    change = (F.when(F.col("_o").isNull(), "new").when(F.col("_n").isNull(), "deleted")
              .when(same, "unchanged").otherwise("changed"))
    j = j.withColumn("change", change)

    def pick(c: str):
        if c in keys:
            return F.col(c)
        if c == deleted_col:
            return F.when(F.col("change") == "deleted", F.lit(True)).when(F.col("_n").isNotNull(), F.col(f"_n.{c}")) \
                .otherwise(F.col(f"_o.{c}"))
        if c in carry:
            return F.coalesce(F.col(f"_o.{c}"), F.col(f"_n.{c}"))
        return F.when(F.col("_n").isNotNull(), F.col(f"_n.{c}")).otherwise(F.col(f"_o.{c}"))

    return j.select(*[pick(c).alias(c) for c in cols], "change")


def score_histograms(reviews: DataFrame, keys: Sequence[str] = ("platform_type",), scores: int = 5) -> DataFrame:
    """Per key: live reviews per score 1..``scores`` as an array, their count and mean score (2 dp)."""
    live = reviews.where(~F.coalesce(F.col("is_deleted"), F.lit(False)) & F.col("score").between(1, scores))
    out = live.groupBy(*keys).agg(*[F.count(F.when(F.col("score") == s, 1)).alias(f"_s{s}") for s in range(1, scores + 1)],
                                  F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("_m"))
    return out.select(*keys, F.array(*[F.col(f"_s{s}") for s in range(1, scores + 1)]).alias("histogram"), "ratings",
                      F.round("_m", 2).alias("mean_score"))


def modal_scores(reviews: DataFrame, keys: Sequence[str] = ("platform_type",), group: str = "country_code") -> DataFrame:
    """Per key: the most common live score, and the groups (countries) whose own modal score differs."""
    live = reviews.where(~F.coalesce(F.col("is_deleted"), F.lit(False)) & F.col("score").isNotNull())
    return mode_with_exceptions(live, list(keys), group, "score")


PAGE_REVIEWS_SCHEMA = ("props struct<pageProps struct<reviews array<struct<id string, rating int, language string, "
                       "dates struct<publishedDate string>, reply struct<publishedDate string>, "
                       "consumer struct<countryCode string>>>>>")
# The page's data script and the overall score shown in the rating widget.
DATA_SCRIPT = r'(?s)<script[^>]*id="__NEXT_DATA__"[^>]*>(.*?)</script>'
SCORE_WIDGET = r'(?s)<div[^>]*data-rating-component[^>]*>.*?<p[^>]*>\s*([0-9]+(?:[.,][0-9]+)?)'


def extract_page_reviews(pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per review embedded in a page: id, published and reply days (UTC), score, country and language."""
    js = F.regexp_extract(F.col(html_col), DATA_SCRIPT, 1)
    r = pages.select(*keep, F.explode(F.from_json(js, PAGE_REVIEWS_SCHEMA)["props"]["pageProps"]["reviews"]).alias("r"))
    return r.select(*keep, F.col("r.id").alias("id"),
                    F.to_date(F.to_timestamp(F.col("r.dates.publishedDate"))).alias("date_published"),
                    F.to_date(F.to_timestamp(F.col("r.reply.publishedDate"))).alias("date_replied"),
                    F.col("r.rating").alias("score"), F.col("r.consumer.countryCode").alias("country_code"),
                    F.col("r.language").alias("language_code"))


def page_scores(pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """The overall score shown on each review page (NULL when the page has no rating widget)."""
    raw = F.regexp_extract(F.col(html_col), SCORE_WIDGET, 1)
    return pages.select(*keep, F.when(raw != "", F.replace(raw, F.lit(","), F.lit(".")).cast("double")).alias("score"))


# One review per payload. Each store has fields of its own.
_REVIEW_PAYLOAD = ("reviewId string, lang string, score int, content string, at string, repliedAt string, id string, "
                   "attributes struct<rating int, title string, body string, territory string, createdDate string>, "
                   "response struct<attributes struct<lastModifiedDate string>>")


def _wall_time(text: str, zone: str) -> Column:
    """A time as wall time of ``zone``; one without an offset is such a time already."""
    has_offset = F.col(text).rlike(r"(Z|[+-]\d\d:?\d\d)$")
    moved = F.convert_timezone(None, F.lit(zone), F.try_to_timestamp(F.col(text)).cast("timestamp_ntz"))
    return F.when(has_offset, moved).otherwise(F.col(text).try_cast("timestamp_ntz"))


def store_reviews(payloads: DataFrame, territories: DataFrame, zone: str) -> DataFrame:
    """Reviews of both stores in the shape of the stored table."""
    r = payloads.select("platform_type", F.from_json("payload", _REVIEW_PAYLOAD).alias("r")).select("platform_type", "r.*").select(
        "*", F.coalesce("reviewId", "id").alias("review_id"), F.coalesce("at", "attributes.createdDate").alias("_published"),
        F.coalesce("repliedAt", "response.attributes.lastModifiedDate").alias("_replied"), F.col("attributes.territory").alias("territory"))
    own_text = F.concat_ws(". ", "attributes.title", "attributes.body")
    return r.where("review_id is not null").join(bounded_broadcast(territories.select("territory", "country_code")), "territory", "left").select(
        "review_id", "platform_type", "country_code", F.coalesce("score", "attributes.rating").alias("score"),
        F.when(F.col("attributes").isNotNull(), own_text).otherwise(F.col("content")).alias("review_text"),
        _wall_time("_published", zone).alias("published_at"), _wall_time("_replied", zone).alias("response_at"),
        F.lit(False).alias("is_deleted"), F.lit(None).cast("long").alias("ticket_id")).dropDuplicates(REVIEW_KEYS)


def worldwide_ratings(ratings: DataFrame, shared_score_platform: int = 1) -> tuple[DataFrame, DataFrame]:
    """(summary per day and store, the counted countries' own scores) from ratings per country.

    One store shows the same worldwide score in most countries: the most
    frequent score counts, with the figures of its largest country. The
    other shows each country its own ratings: they are added up.
    """
    keys = ["record_date", "platform_type"]
    counted = ratings.where("score != 0")
    shared = F.col("platform_type") == shared_score_platform
    per_score = counted.where(shared).groupBy(*keys, "score").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct((-F.col("rating_cnt")).alias("order"), "country_code", "rating_cnt", "histogram")).alias("largest"))
    common = per_score.groupBy(*keys).agg(F.sum("n").alias("countries"), F.min(F.struct((-F.col("n")).alias("order"), "score", "n", "largest")).alias("c"))
    worldwide = common.select(*keys, "c.score", "c.largest.rating_cnt", "c.largest.histogram", (F.col("countries") - F.col("c.n")).alias("other_countries"))
    weighted = F.sum(F.col("score").cast("decimal(12,6)") * F.col("rating_cnt"))
    added = counted.where(~shared).groupBy(*keys).agg(
        F.round(F.try_divide(weighted, F.sum("rating_cnt")), 2).cast("double").alias("score"), F.sum("rating_cnt").alias("rating_cnt"),
        F.array(*[F.sum(F.get("histogram", F.lit(star))) for star in range(5)]).alias("histogram"), F.count(F.lit(1)).alias("other_countries"))
    return worldwide.unionByName(added), counted.select(*keys, "country_code", "score")
