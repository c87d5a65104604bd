"""What the finished panel says about providers: comparison with peers and last year, what follows
a regulator decision, and how outcomes move with staffing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupanel.functions import text as T
from edupanel.operators.fixed_effects import fixed_effects_fit

#: The outcome and staffing figures that providers are compared by.
MEASURES = ["success_all", "attrition_all", "sessional_prop", "ssr_all"]
#: Outcomes modelled, and the terms they are modelled on.
OUTCOMES = ["attrition_all", "success_all"]
OUTCOME_TERMS = ["sessional_prop", "senior_prop", "ssr_all", "postgrad_prop", "int_prop", "bfoe_entropy"]


def provider_years(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Each code_year of the panel once; tied dominant fields repeat it with equal ``columns``."""
    return panel.select("code_year", "prv", "ref_year", *columns).dropDuplicates(["code_year"])


def _long(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """One row per measure with a value: ``keys, measure, value``."""
    return rows.unpivot(keys, measures, "measure", "value").where(F.col("value").isNotNull())


def scorecard(panel: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Each provider-year's figures beside the provider's own last year and its peers.

    Peers are all provider-years of the same sector type and year with a value, the row itself
    included. A rank of 1 is the largest value; equal values share a rank. Last year's value
    needs exactly one code_year of the provider in that year.
    """
    rows = provider_years(panel, ["TEQSA_type", *measures])
    last = (
        rows.groupBy("prv", "ref_year").agg(F.count(F.lit(1)).alias("n"), *[F.max(m).alias(m) for m in measures]).where("n = 1")
        .withColumn("ref_year", F.col("ref_year") + 1)
    )
    last = _long(last, ["prv", "ref_year"], measures).withColumnRenamed("value", "previous_value")
    peers = Window.partitionBy("measure", "ref_year", "TEQSA_type")

    def among_peers(figure: Column) -> Column:
        return F.when(F.col("TEQSA_type").isNotNull(), figure)

    figures = _long(rows, ["code_year", "prv", "ref_year", "TEQSA_type"], measures).withColumns({
        "peers": among_peers(F.count(F.lit(1)).over(peers)),
        "peer_median": among_peers(F.median("value").over(peers)),
        "peer_rank": among_peers(F.rank().over(peers.orderBy(F.desc("value")))).cast("long"),
    })
    return figures.join(last, ["prv", "ref_year", "measure"], "left").select(
        "code_year", "measure", "prv", "ref_year", "TEQSA_type", "value", "previous_value", "peers", "peer_median", "peer_rank")


def decision_followup(panel: DataFrame, negative_keys: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Mean figures in a provider's year and the next, by what the regulator decided in that year.

    A year is ``negative`` with any negative decision, ``other`` with only other ones and ``none``
    without any. A provider with several code_years in a year counts once, with their mean.
    """
    rows = provider_years(panel, measures).groupBy("prv", "ref_year").agg(*[F.avg(m).alias(m) for m in measures])
    decided = (
        negative_keys.where(T.is_digits(F.col("ref_year")))
        .groupBy("prv", F.col("ref_year").try_cast("int").alias("ref_year"))
        .agg(F.when(F.bool_or("dec_negative"), "negative").otherwise("other").alias("decision_status"))
    )
    figures = _long(rows, ["prv", "ref_year"], measures)
    after = figures.select("prv", (F.col("ref_year") - 1).alias("ref_year"), "measure", F.col("value").alias("after"))
    return (
        figures.join(after, ["prv", "ref_year", "measure"]).join(decided, ["prv", "ref_year"], "left")
        .groupBy(F.coalesce("decision_status", F.lit("none")).alias("decision_status"), "measure")
        .agg(F.count(F.lit(1)).alias("provider_years"), F.avg("value").alias("mean_before"), F.avg("after").alias("mean_after"))
    )


def outcome_model(panel: DataFrame, outcomes: list[str] = OUTCOMES, terms: list[str] = OUTCOME_TERMS) -> DataFrame:
    """How each outcome moves with staffing and student mix within a provider, net of yearly changes of the sector."""
    rows = provider_years(panel, [*outcomes, *terms])
    found = []
    for outcome in outcomes:
        fit = fixed_effects_fit(rows, outcome, terms, "prv", "ref_year")
        found += [(outcome, t.term, t.coefficient, t.std_error, fit.observations, fit.entities) for t in fit.terms]
    return panel.sparkSession.createDataFrame(
        found, "outcome string, term string, coefficient double, std_error double, observations long, providers long")
