"""How customers behave: who comes back, how many there are, what they may like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14
# Candidates that one task ranks, so that a task takes the same memory however many customers there are.
CANDIDATES_A_TASK = 1_000_000
# The most rented films of each category, which every task knows.
COMMON_PLACES = 1_000


def _month(column: str) -> Column:
    return F.trunc(F.to_date(column), "month")


# --- retention ---------------------------------------------------------------------------------


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each month's new customers who rent in the months after.

    The fact is reduced to one row per customer and month before customers are
    looked at one by one, so a hot account counts as a few rows.
    """
    months = fact.where(F.col("rental_date").isNotNull()).select("customer_id", _month("rental_date").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = months.withColumn("cohort", first).groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    # All of a cohort rent in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


# --- distinct customers from stored summaries --------------------------------------------------


def customer_sketches(fact: DataFrame) -> DataFrame:
    """One sketch of the renting customers per store and month."""
    dated = fact.where(F.col("rental_date").isNotNull())
    return dated.groupBy("store_id", _month("rental_date").alias("month")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers per store for months, quarters and years,
    from monthly sketches alone. Who rents in several months counts once."""
    periods = F.array(*[
        F.struct(F.lit(name).alias("period"), F.to_date(F.date_trunc(name, "month")).alias("period_start")) for name in ("month", "quarter", "year")
    ])
    merged = sketches.select("store_id", "sketch", F.inline(periods)).groupBy("store_id", "period", "period_start").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("store_id", "period", "period_start", F.hll_sketch_estimate("sketch").cast("double").alias("customers"))


# --- recommendations ---------------------------------------------------------------------------


def taken_films(fact: DataFrame) -> DataFrame:
    """Each customer's films with their number of rentals, and when the
    customer first took them."""
    rentals = fact.groupBy("customer_id", "film_id", "rental_id").agg(F.min("rental_date").alias("rental_date"))
    return rentals.groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_date"))


def without_last_film(taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``taken`` without the film each customer took up last, and those films."""
    latest = F.max(F.struct("first_date", "film_id")).alias("latest")
    last = taken.groupBy("customer_id").agg(latest).select("customer_id", F.col("latest.film_id").alias("film_id"))
    return taken.join(last, ["customer_id", "film_id"], "left_anti"), last


def taste_strength(taken: DataFrame, share: DataFrame) -> float | None:
    """How many rentals a customer needs before their own mix of categories
    says as much as everybody's; null if customers don't differ more than chance.

    Estimated from how far the mixes vary beyond multinomial sampling.
    """
    mine = taken.groupBy("customer_id", "category").agg(F.sum("rentals").alias("n"))
    total = F.sum("n").over(Window.partitionBy("customer_id"))
    mine = mine.withColumn("total", total).join(share, "category")
    # The chi-square statistic of one customer is sum(n^2 / (total p)) - total.
    one = mine.groupBy("customer_id").agg((F.sum(F.col("n") * F.col("n") / (F.col("total") * F.col("p"))) - F.max("total")).alias("x"), F.max("total").alias("total"))
    customers, rentals, x = one.agg(F.count(F.lit(1)), F.sum("total"), F.sum("x")).first()
    categories = share.count()
    if not customers or categories < 2:
        return None
    spread = x / (categories - 1)
    return max(0.0, rentals - spread) / (spread - customers) if spread > customers else None


def recommend_films(taken: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best films for each customer that they never rented:
    ``customer_id``, ``rank``, ``film_id``, ``title`` and ``score``.

    A film's score is its share of all rentals, raised or lowered by how much
    more than others the customer rents from its category. How far a customer's
    own mix is trusted is learned from all customers (see ``taste_strength``).

    Within a category all customers share one order of films. The best ``k`` of
    a category for a customer are therefore the first gaps between the films
    they know, and only these are scored: a few rows for each customer, however
    many films there are.

    These gaps are nearly always among the first places of a category, which
    are sent to every task. Customers who know so many films that theirs reach
    further are joined with all films instead.
    """
    category = F.coalesce(F.lower(F.trim("category")), F.lit("")).alias("category")
    films = taken.groupBy("film_id").agg(F.sum("rentals").alias("rentals")).join(film.select("film_id", "title", category), "film_id")
    nth = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("rentals"), "film_id"))
    films = films.withColumn("place", nth)
    groups = films.groupBy("category").agg(F.sum("rentals").alias("n"), F.max("place").alias("size"))
    rows = groups.collect()  # one for each category
    everything = sum(r.n for r in rows)
    share = groups.select("category", (F.col("n") / F.lit(float(everything or 1))).alias("p"))
    known = taken.join(films.select("film_id", "category", "place"), "film_id").select("customer_id", "category", "place", "rentals")
    strength = taste_strength(known, share)

    # Each category ends with a place that no film has, so that every gap has a place behind it.
    ends = F.array(*[F.struct(F.lit(r.category).alias("category"), F.lit(r.size + 1).alias("place"), F.lit(0).cast("long").alias("rentals")) for r in rows])
    if not rows:
        ends = F.expr("cast(array() as array<struct<category string, place int, rentals long>>)")
    places = known.unionByName(known.select("customer_id").distinct().select("customer_id", F.inline(ends)))
    customers = taken.agg(F.approx_count_distinct("customer_id")).first()[0]
    tasks = max(taken.sparkSession.sparkContext.defaultParallelism, customers * len(rows) * k // CANDIDATES_A_TASK + 1)
    places = places.repartition(tasks, "customer_id")

    customer, own = Window.partitionBy("customer_id"), Window.partitionBy("customer_id", "category")
    ordered = own.orderBy("place")
    before = F.coalesce(F.lag("place").over(ordered), F.lit(0))
    free = (before - F.row_number().over(ordered) + 1).alias("free")
    gaps = places.select("customer_id", "category", "place", before.alias("before"), free, F.sum("rentals").over(own).alias("mine"), F.sum("rentals").over(customer).alias("total"))
    gaps = gaps.where((F.col("place") > F.col("before") + 1) & (F.col("free") < k))
    gaps = gaps.withColumn("last", F.least(F.col("place") - 1, F.col("before") + k - F.col("free"))).withColumn("reach", F.max("last").over(customer))

    liking = F.lit(1.0)
    if strength is not None:
        gaps = gaps.join(F.broadcast(share), "category")
        liking = (F.col("mine") + strength * F.col("p")) / ((F.col("total") + strength) * F.col("p"))
    gaps = gaps.withColumn("liking", liking)

    def best(gaps: DataFrame, films: DataFrame) -> DataFrame:
        candidates = gaps.select("customer_id", "category", "liking", F.explode(F.sequence(F.col("before") + 1, "last")).alias("place"))
        scored = candidates.join(films, ["category", "place"]).withColumn("score", F.col("rentals") / F.lit(float(everything or 1)) * F.col("liking"))
        rank = F.row_number().over(customer.orderBy(F.desc("score"), "film_id"))
        return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_id", "rank", "film_id", "title", "score")

    suggested = best(gaps.where(F.col("reach") <= COMMON_PLACES), F.broadcast(films.where(F.col("place") <= COMMON_PLACES)))
    if any(r.size > COMMON_PLACES for r in rows):
        suggested = suggested.unionByName(best(gaps.where(F.col("reach") > COMMON_PLACES), films))
    return suggested


def recommendation_quality(taken: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """How often suggestions hold the film that each customer took up last,
    when that film is left out of learning: ``customers``, ``hits``,
    ``hit_rate``, and ``random_rate``, what ``k`` candidates drawn evenly give."""
    learned, last = without_last_film(taken)
    hits = recommend_films(learned, film, k).join(last, ["customer_id", "film_id"], "left_semi").select("customer_id").withColumn("hit", F.lit(1))
    candidates = F.lit(learned.select("film_id").distinct().count()) - F.col("known")
    known = learned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("known"))
    drawn = F.when(candidates > 0, F.least(F.lit(1.0), k / candidates)).otherwise(0.0)
    all_ = known.join(hits, "customer_id", "left").agg(F.count(F.lit(1)).alias("customers"), F.count("hit").alias("hits"), F.avg(drawn).alias("random_rate"))
    return all_.select("customers", "hits", F.try_divide("hits", "customers").alias("hit_rate"), "random_rate")
