"""Answering the dashboard's report requests in bulk.

Instead of one query per request, each view's requests are answered
together: the processed sales are aggregated once to the grain the view
needs, and the requests are joined to that aggregate. The cost is one
aggregation of the sales plus a join against a table that is already
small (one row per city, or per city and customer type), however many
requests arrive. Filter values are joined as data, never spliced into
query text, so quotes and odd spellings in a request match only
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.metrics import period_buckets
from tillroll.operators.reports import top_category_per_city

# Dashboard time periods and the calendar grouping each one asks for.
TIME_PERIOD_GROUPINGS = {"hourly": "hour", "daily": "weekday", "monthly": "month"}

# Join key of "every customer type", distinct from any ``=<type>`` key.
_ALL_TYPES = "*"
# Requests are spread over this many salt buckets when joined on a low-cardinality key.
SALT_BUCKETS = 32


def _type_key(customer_type: Column) -> Column:
    """Request filter -> join key: NULL means all types, otherwise ``=<type>`` exactly."""
    return F.when(customer_type.isNull(), F.lit(_ALL_TYPES)).otherwise(F.concat(F.lit("="), customer_type))


def _views(requests: DataFrame, view: str) -> DataFrame:
    return requests.where(F.col("view") == F.lit(view))


def salted_join(
    requests: DataFrame, answers: DataFrame, keys: list[str], how: str = "inner", buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Join many requests to a small answer table on a key with few distinct values.

    A plain join sends every request with the same key (all requests for
    "every customer type", say) to one task. Here each request gets a salt
    from its id and the answer table is copied once per salt, so the
    requests of one key spread over ``buckets`` tasks. The answer table is an
    aggregate (a row per key and city or bucket), so the copies stay small.
    """
    salted_requests = requests.withColumn("_salt", F.pmod(F.xxhash64("request_id"), F.lit(buckets)))
    salted_answers = answers.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_requests.join(salted_answers, [*keys, "_salt"], how).drop("_salt")


def area_category_requests(processed: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ``area`` request: the city's top category by spend and that spend.

    The area must equal the city exactly; unknown areas get NULLs.
    """
    best = top_category_per_city(processed).withColumnRenamed("city", "area")
    asked = _views(requests, "area").select("request_id", "area")
    # Popular cities draw many requests; salting keeps one city's requests off a single task.
    return salted_join(asked, best, ["area"], "left").select("request_id", "area", "category", "total_spent")


def _by_type_and_all(df: DataFrame, group: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate per (customer type, ``group``) and per ``group`` over all types, in one pass.

    Grouping sets expand each row once per set before the partial
    aggregation, so both grains share a scan and a shuffle. The output
    carries ``type_key`` for joining request filters.
    """
    grouped = df.groupingSets([["customer_type", *group], group], "customer_type", *group).agg(
        *aggs, F.grouping_id().alias("_gid")
    )
    key = F.when(F.col("_gid") > 0, F.lit(_ALL_TYPES)).otherwise(F.concat(F.lit("="), F.col("customer_type")))
    return grouped.withColumn("type_key", key).drop("_gid", "customer_type")


def dashboard_slice_requests(processed: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ``demographics`` request and city: spend, transactions, customers and units.

    A request keeps the sales of its customer type (NULL: all) and of its
    listed cities (NULL or empty: all); each listed city appears once.
    Distinct customers cannot be added up across types, so the sales are
    aggregated at both grains, per type and over all types, in one pass.
    """
    per_city = _by_type_and_all(
        processed.where(F.col("city").isNotNull()),
        ["city"],
        [
            F.sum("total_amount").alias("total_spent"),
            F.count("customer_id").alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("quantity").alias("total_quantity"),
        ],
    )
    # Each per-city row answers two kinds of request: those listing its city, and those
    # asking for every city. Offering it under both keys lets one equi-join serve both,
    # so the sales are aggregated once.
    offered = per_city.withColumn(
        "_for", F.explode(F.array(F.struct(F.lit(False).alias("all"), F.col("city").alias("city")),
                                  F.struct(F.lit(True).alias("all"), F.lit("").alias("city"))))
    )
    offered = offered.select("*", F.col("_for.all").alias("_all"), F.col("_for.city").alias("_match")).drop("_for")
    asked = _views(requests, "demographics").select(
        "request_id", _type_key(F.col("customer_type")).alias("type_key"), "cities"
    )
    every_city = F.col("cities").isNull() | (F.size("cities") == 0)
    wanted = asked.select(
        "request_id",
        "type_key",
        every_city.alias("_all"),
        F.explode(
            F.when(every_city, F.array(F.lit(""))).otherwise(F.array_distinct("cities"))
        ).alias("_match"),
    )
    columns = ["request_id", "city", "total_spent", "transactions", "customers", "total_quantity"]
    return salted_join(wanted, offered, ["type_key", "_all", "_match"]).select(*columns)


def advanced_period_requests(processed: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ``advanced`` request and bucket: mean sale and rows, by hour, weekday or month.

    Sales are summed per (customer type, period, bucket) and over all types;
    a mean is then an exact ratio of a sum and a count. Unknown periods
    (``weekly``, NULL) give no rows.
    """
    per_bucket = _by_type_and_all(
        period_buckets(processed),
        ["period", "bucket"],
        [
            F.sum("total_amount").alias("_sum"),
            F.count("total_amount").alias("_n"),
            F.count(F.lit(1)).alias("transactions"),
        ],
    ).withColumn("avg_total", F.try_divide(F.col("_sum"), F.col("_n")))
    grouping = F.create_map(*[F.lit(x) for kv in TIME_PERIOD_GROUPINGS.items() for x in kv])
    asked = _views(requests, "advanced").select(
        "request_id",
        _type_key(F.col("customer_type")).alias("type_key"),
        grouping[F.col("time_period")].alias("period"),
    ).where(F.col("period").isNotNull())
    return salted_join(asked, per_bucket, ["type_key", "period"]).select(
        "request_id", "bucket", "avg_total", "transactions"
    )
