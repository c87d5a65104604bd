"""Student-load features per provider-year (``code_year``).

Every feature comes from one grouped pass over the load facts, :func:`load_profile`: per
code_year the total load, the course-level and citizenship parts and the 13 field sums as
conditional aggregates.  The facts are the largest table, so they are scanned once, combined
map-side and shuffled once by ``code_year``; Catalyst prunes the sums a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.functions import fields
from edupanel.functions.numeric import safe_div
from edupanel.operators.composition import conditional_sum, dominant_mix, two_way_share

POSTGRAD, UNDERGRAD = "Postgrad by course", "Undergrad"
INTERNATIONAL, DOMESTIC = "International", "Domestic"

MIX_COLUMNS = dict(
    category="primary_bfoe",
    total="eftsl_sum",
    top_prop="primary_bfoe_prop",
    entropy="bfoe_entropy",
    gini="bfoe_gini_impurity",
)


def load_facts(load: DataFrame) -> DataFrame:
    """The typed facts as delivered (the reader already selected by name and nulled NaN)."""
    return load


def load_profile(load: DataFrame) -> DataFrame:
    """One row per non-null code_year with every load aggregate the features need."""
    lvl, cit, bfoe, v = F.col("Course_level"), F.col("citizenship"), F.col("primary_BFOE"), F.col("EFTSL")
    return (
        load.where(F.col("code_year").isNotNull())
        .groupBy("code_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias("eftsl"),
            F.count(lvl).alias("level_rows"),
            conditional_sum(lvl, POSTGRAD, v).alias("postgrad_eftsl"),
            conditional_sum(lvl, UNDERGRAD, v).alias("undergrad_eftsl"),
            F.count(cit).alias("citizenship_rows"),
            conditional_sum(cit, INTERNATIONAL, v).alias("international_eftsl"),
            conditional_sum(cit, DOMESTIC, v).alias("domestic_eftsl"),
            F.count(bfoe).alias("field_rows"),
            *[conditional_sum(bfoe, label, v).alias(code) for label, code in fields.FIELD_LABELS],
        )
    )


def load_totals(load: DataFrame) -> DataFrame:
    """Total load and row count per code_year over every row."""
    return load_profile(load).select("code_year", "eftsl", "rows")


def level_totals(load: DataFrame, level: str) -> DataFrame:
    """Load per (level value, code_year) for rows where both are present."""
    return (
        load.where(F.col(level).isNotNull() & F.col("code_year").isNotNull())
        .groupBy(level, "code_year")
        .agg(F.coalesce(F.sum("EFTSL"), F.lit(0.0)).alias("eftsl"))
    )


def postgrad_prop() -> F.Column:
    """Postgraduate share from the profile's part sums (0 when both are 0)."""
    return two_way_share(F.col("postgrad_eftsl"), F.col("undergrad_eftsl"))


def int_prop() -> F.Column:
    """International share from the profile's part sums (0 when both are 0)."""
    return two_way_share(F.col("international_eftsl"), F.col("domestic_eftsl"))


def postgrad_share(load: DataFrame) -> DataFrame:
    p = load_profile(load)
    return p.where(F.col("level_rows") > 0).select("code_year", postgrad_prop().alias("postgrad_prop"))


def international_share(load: DataFrame) -> DataFrame:
    p = load_profile(load)
    return p.where(F.col("citizenship_rows") > 0).select("code_year", int_prop().alias("int_prop"))


def field_load_wide(load: DataFrame) -> DataFrame:
    """Load per code_year spread over the 13 field columns (0 where a field has none)."""
    return load_profile(load).where(F.col("field_rows") > 0).select("code_year", *fields.CODES)


def field_load_long(load: DataFrame) -> DataFrame:
    """The wide field table unpivoted: 13 rows per code_year, zeros kept."""
    return field_load_wide(load).unpivot("code_year", fields.CODES, "bfoe", "eftsl")


def field_shares(load: DataFrame) -> DataFrame:
    """Each field's load, the code_year's total over the 13 fields, and its share."""
    wide = field_load_wide(load)
    total = sum((F.col(c) for c in fields.CODES[1:]), F.col(fields.CODES[0]))
    long = wide.withColumn("eftsl_sum", total).unpivot(
        ["code_year", "eftsl_sum"], fields.CODES, "bfoe", "eftsl"
    )
    prop = F.when(F.col("eftsl") != 0, safe_div(F.col("eftsl"), F.col("eftsl_sum")))
    return long.select("code_year", "bfoe", "eftsl", "eftsl_sum", prop.alias("eftsl_prop"))


def field_mix_from_profile(profile: DataFrame, *, ties: str = "all", keep_unmatched: bool = False) -> DataFrame:
    return dominant_mix(profile, ["code_year"], fields.CODES, ties=ties, keep_unmatched=keep_unmatched, **MIX_COLUMNS)


def field_mix(load: DataFrame, *, ties: str = "all") -> DataFrame:
    """Dominant field, its share, and entropy and Gini impurity of the field mix per code_year.

    Only the 13 exact field labels count.  Every field tied at the maximum gives its own row
    (``ties='first'`` keeps the first in label order); code_years whose maximum is 0 give none.
    """
    return field_mix_from_profile(load_profile(load), ties=ties)


def year_of_code(code_year: F.Column) -> F.Column:
    """The integer after the last '-' of a code_year."""
    return F.substring_index(code_year, "-", -1).try_cast("int")


def field_dominance_counts(load: DataFrame) -> DataFrame:
    mix = field_mix(load)
    return (
        mix.withColumn("ref_year", year_of_code(F.col("code_year")))
        .groupBy("ref_year", "primary_bfoe")
        .agg(F.count(F.lit(1)).alias("provider_years"), F.avg("primary_bfoe_prop").alias("mean_prop"))
    )


def with_sector(facts: DataFrame, providers: DataFrame) -> DataFrame:
    """Attach each fact row's TEQSA_type by provider_code; facts without a provider vanish."""
    dim = providers.select("provider_code", "TEQSA_type")
    return facts.join(dim, "provider_code", "inner")


def load_by_sector_field(load: DataFrame, providers: DataFrame) -> DataFrame:
    code = fields.field_code(F.col("primary_BFOE"))
    known = load.where(F.col("primary_BFOE").isin(fields.LABELS))
    # Aggregate to provider level first so the join carries one row per provider, year and field.
    per_provider = known.groupBy("provider_code", "ref_year", code.alias("bfoe")).agg(
        F.sum("EFTSL").alias("eftsl")
    )
    return (
        with_sector(per_provider, providers)
        .groupBy("ref_year", "TEQSA_type", "bfoe")
        .agg(F.coalesce(F.sum("eftsl"), F.lit(0.0)).alias("eftsl"))
    )


def international_share_by_sector(load: DataFrame, providers: DataFrame) -> DataFrame:
    cit, v = F.col("citizenship"), F.col("EFTSL")
    per_provider = load.groupBy("provider_code", "ref_year").agg(
        F.sum(F.when(cit == INTERNATIONAL, v)).alias("i"),
        F.sum(F.when(cit == DOMESTIC, v)).alias("d"),
    )
    return (
        with_sector(per_provider, providers)
        .groupBy("ref_year", "TEQSA_type")
        .agg(
            two_way_share(F.coalesce(F.sum("i"), F.lit(0.0)), F.coalesce(F.sum("d"), F.lit(0.0))).alias("int_prop")
        )
    )


def approx_field_load_quantiles(load: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive provider-year field load per year and field."""
    long = field_load_long(load).where(F.col("eftsl") > 0)
    q = F.percentile_approx("eftsl", [0.5, 0.9], accuracy)
    return (
        long.withColumn("ref_year", year_of_code(F.col("code_year")))
        .groupBy("ref_year", "bfoe")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("ref_year", "bfoe", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_provider_count_by_field(load: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct providers with positive load per year and field (HyperLogLog++)."""
    known = load.where(F.col("primary_BFOE").isin(fields.LABELS) & (F.col("EFTSL") > 0))
    return known.groupBy("ref_year", fields.field_code(F.col("primary_BFOE")).alias("bfoe")).agg(
        F.approx_count_distinct("provider_code", rsd).alias("providers")
    )
