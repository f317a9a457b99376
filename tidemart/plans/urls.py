"""Site URL classification for SEO reports.

Each URL of the site is put into one of nine page types, and search
pages give up their keyword and region, company pages their company.
Search pages start with a country's *search word* (``/jobs-nurse/berlin``),
so the rules depend on the country's word list, which is an input table
(country code, word, position). The lists are collected per country into
one small broadcast array and matched with higher-order functions, so
classifying needs no shuffle of the URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.text import country_from_host
from tidemart.operators.joins import bounded_broadcast
from tidemart.plans.common import table
from tidemart.plans.logs import parse_lines

# Page types in rule order; the first rule that matches wins.
PAGE_TYPES = [(1, "serp"), (2, "region_main"), (3, "comp"), (4, "cdp"), (5, "jdp"), (6, "desc"), (7, "away"),
              (8, "with_param"), (9, "other")]

# Search words used for every country in addition to its own list.
DEFAULT_SEARCH_WORDS = ["search", "jobs"]

# Pages named by their first folder, followed by a number and a name: /jdp/123/nurse.
NUMBERED_PAGES = {"company": 4, "jdp": 5, "desc": 6, "away": 7}


def strip_host(url) -> Column:
    """Drop scheme and host, then a leading mobile prefix ``/m/``."""
    c = F.col(url) if isinstance(url, str) else url
    no_host = F.regexp_replace(F.trim(c), r"(?i)^https?://[^/]+", "")
    return F.regexp_replace(no_host, r"(?i)^/m/", "/")


def seo_decode(c: Column) -> Column:
    """URL text to words: '-' is a space, '+' a hyphen, then percent-decoding (a bad escape keeps the text)."""
    swapped = F.translate(c, "-+", " -")
    return F.coalesce(F.try_url_decode(swapped), swapped)


def seo_encode(word: Column) -> Column:
    """A search word as it appears in URLs: percent-encoded, spaces as '-', hyphens as '+'."""
    return F.translate(F.url_encode(word), "+-", "-+")


def word_arrays(words: DataFrame, default_words=DEFAULT_SEARCH_WORDS) -> DataFrame:
    """Per lower-case country code, its encoded search words in list order, then the default words."""
    ordered = words.select(F.lower(F.trim(F.col("country"))).alias("country"), "position", "word")
    per_country = ordered.groupBy("country").agg(F.array_sort(F.collect_list(F.struct("position", "word"))).alias("w"))
    defaults = F.array(*[F.lit(w) for w in default_words])
    return per_country.select("country", F.concat(F.transform(F.col("w"), lambda s: s["word"]), defaults).alias("words"))


def _split_path(path: Column) -> tuple[Column, Column]:
    """(folders of the path without empty ones, query text or NULL)."""
    query = F.when(F.contains(path, F.lit("?")), F.substring(path, F.instr(path, "?") + 1, F.length(path)))
    return F.filter(F.split(F.substring_index(path, "?", 1), "/"), lambda x: x != ""), query


def classify_urls(urls: DataFrame, words: DataFrame, url_col: str = "url", country_col: str = "country",
                  default_words=DEFAULT_SEARCH_WORDS) -> DataFrame:
    """Add ``path``, ``type_id``, ``type``, ``keyword``, ``region`` and ``company`` to every URL row.

    A first folder that is a search word of the country, alone or followed
    by ``-`` and more text, makes a search page: without a query it names
    keyword and region, with the query ``main`` a region's main page, with
    ``comp`` a company search. Other pages go by their first folder; what is
    left is told apart by whether it has a query.
    """
    encoded = word_arrays(words, default_words).select(
        F.col("country").alias("_wc"), F.transform("words", lambda w: F.lower(seo_encode(w))).alias("_words"))
    defaults = F.array(*[F.lower(seo_encode(F.lit(w))) for w in default_words])
    rows = (urls.withColumn("path", strip_host(F.col(url_col))).withColumn("_cc", F.lower(F.trim(F.col(country_col))))
            .join(bounded_broadcast(encoded), F.col("_cc") == F.col("_wc"), "left"))
    folders, query = _split_path(F.col("path"))
    rows = rows.withColumns({"_folders": folders, "_query": query}).withColumn("_first", F.coalesce(F.get("_folders", F.lit(0)), F.lit("")))
    fits = F.filter(F.coalesce("_words", defaults), lambda w: F.startswith(F.concat(F.lower("_first"), F.lit("-")), F.concat(w, F.lit("-"))))
    rows = rows.withColumn("_word", F.get(fits, F.lit(0)))
    # What follows the search word in the first folder, and the folders after it.
    after = F.substring(F.col("_first"), F.length("_word") + 2, F.length("_first"))
    rows = rows.withColumns({"_after": after, "_rest": F.array_join(F.slice("_folders", 2, F.greatest(F.size("_folders"), F.lit(1))), "/")})
    is_search, kind = F.col("_word").isNotNull(), F.lower("_query")
    numbered = F.create_map(*[F.lit(x) for pair in NUMBERED_PAGES.items() for x in pair])
    has_number = F.get("_folders", F.lit(1)).rlike(r"^-?\d+$") & (F.size("_folders") > 2) & F.col("_query").isNull()
    type_id = (F.when(is_search & F.col("_query").isNull() & (F.size("_folders") <= 2), 1)
               .when(is_search & (kind == "main") & (F.col("_after") == "") & (F.col("_rest") != ""), 2)
               .when(is_search & (kind == "comp") & (F.col("_after") != "") & (F.col("_rest") == ""), 3)
               .when(has_number & numbered[F.lower("_first")].isNotNull(), numbered[F.lower("_first")])
               .when(F.col("_query") != "", 8).otherwise(9))
    names = F.create_map(*[F.lit(x) for pair in PAGE_TYPES for x in pair])
    rows = rows.withColumn("type_id", type_id.cast("int"))
    kind = F.col("type_id")

    def words_of(text: Column) -> Column:
        return F.when(F.trim(text) != "", seo_decode(F.trim(text)))

    page_name = F.array_join(F.slice("_folders", 3, F.greatest(F.size("_folders"), F.lit(1))), "/")
    return rows.withColumns({
        "type": names[kind],
        "keyword": F.when(kind == 1, words_of(F.col("_after"))),
        "region": F.when(kind.isin(1, 2), words_of(F.col("_rest"))),
        "company": F.when(kind == 3, words_of(F.col("_after"))).when(kind == 4, words_of(page_name)),
    }).drop("_cc", "_wc", "_words", "_folders", "_query", "_first", "_word", "_after", "_rest")


SEARCH_WORD_SCHEMA = T.StructType([T.StructField("country", T.StringType()), T.StructField("position", T.IntegerType()),
                                   T.StructField("word", T.StringType())])


def request_urls(raw_log: DataFrame) -> DataFrame:
    """Distinct (country, url) of parsed CDN request lines with their request counts; url is path plus query."""
    j = parse_lines(raw_log).where(~F.col("_bad")).select("j.*")
    query = F.coalesce(F.col("url.query"), F.lit(""))
    url = F.when(query == "", F.col("url.path")).otherwise(F.concat(F.col("url.path"), F.lit("?"), query))
    reqs = j.select(country_from_host(F.col("url.domain")).alias("country"), url.alias("url")) \
        .where(F.col("url").isNotNull())
    return reqs.groupBy("country", "url").agg(F.count(F.lit(1)).alias("requests"))


def seo_url_classification(spark: SparkSession, base_dir: str, words: DataFrame | None = None) -> DataFrame:
    """Page type, keyword, region and company of every requested URL in the CDN log.

    ``words`` is the country word list (country, position, word); without
    it only the default search words apply.
    """
    words = words if words is not None else spark.createDataFrame([], SEARCH_WORD_SCHEMA)
    classified = classify_urls(request_urls(table(spark, base_dir, "edge_log")), words)
    return classified.select("country", "url", "requests", "path", "type_id", "type", "keyword", "region", "company")
