"""Regulator decisions: title parsing, keyword flags and counts.

A decision is *kept* when its description does not mention an extension, its Type is exactly
``Decision`` and its stripped DecisionType is one of the four registration and accreditation
types.  Its provider is the stripped ProviderID.  The regulator's register may list an ID more
than once; a joined decision then repeats once per listing.  Counting jobs carry that
repetition as a weight (``copies``) on pre-aggregated rows instead of duplicating records, so
the register join sees one row per provider, year and type rather than every record.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from edupanel.functions import text as T
from edupanel.operators.flags import count_flags

KEPT_TYPE = "Decision"
KEPT_DECISION_TYPES = ["Registration", "Re-registration", "Accreditation", "Re-accreditation"]


@dataclass(frozen=True)
class KeywordRules:
    """Case-sensitive substring alternatives ('|'-separated) behind each decision flag."""

    condition: str = "ondition"
    staff_ratio: str = "staff ratio|SSR"
    sessional: str = "essional|asual"
    attrition: str = "ttrition"
    progress: str = "uccess|rogress"
    rejected_description: str = "reject|Reject|not|Not|Cancel r|cancel r|Cancel a|cancel a"
    rejected_course: str = "reject|Reject"
    extension: str = "Exten|exten"
    # 'pandas': a missing Text suppresses the Description match and leaves topic flags null;
    # 'symmetric': a test on a missing field is simply false.
    missing: str = "pandas"
    kept_type: str = KEPT_TYPE
    kept_decision_types: tuple[str, ...] = field(default=tuple(KEPT_DECISION_TYPES))


DEFAULT_RULES = KeywordRules()
SYMMETRIC_RULES = KeywordRules(missing="symmetric")

FLAG_COLUMNS = [
    "dec_negative", "dec_rejected", "dec_condition", "dec_staff_ratio",
    "dec_sessional", "dec_attrition", "dec_progress",
]
COUNT_COLUMNS = [
    "dec_any_adverse", "dec_formal_adverse", "dec_rejected", "dec_condition",
    "dec_staff_ratio", "dec_sessional", "dec_attrition", "dec_progress",
]
TOPICS = ["dec_staff_ratio", "dec_sessional", "dec_attrition", "dec_progress"]


def title_parts(decisions: DataFrame) -> DataFrame:
    """Title, its description (all but the last three tokens), its last token and that as a year."""
    title = F.col("Title")
    year_text = T.last_token(title)
    return decisions.select(
        "Title",
        T.drop_last_tokens(title).alias("description"),
        year_text.alias("title_year"),
        T.digits_to_int(year_text).alias("ref_year"),
    )


def kept_records(decisions: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """Kept decisions with prv, year text, stripped DecisionType and the flag columns."""
    title = F.col("Title")
    desc = T.drop_last_tokens(title)
    text, course = F.col("Text"), F.col("CourseID")
    d = decisions.select(
        desc.alias("Description"),
        T.last_token(title).alias("Year"),
        "Text", "CourseID", "Type",
        T.strip_ws(F.col("DecisionType")).alias("DecisionType"),
        T.strip_ws(F.col("ProviderID")).alias("prv"),
    )
    kept = d.where(
        F.col("Description").isNotNull()
        & ~T.contains_any(F.col("Description"), rules.extension)
        & (F.col("Type") == F.lit(rules.kept_type))
        & F.col("DecisionType").isin(list(rules.kept_decision_types))
    )
    dsc = F.col("Description")
    topic = {
        "dec_staff_ratio": T.contains_any(text, rules.staff_ratio),
        "dec_sessional": T.contains_any(text, rules.sessional),
        "dec_attrition": T.contains_any(text, rules.attrition),
        "dec_progress": T.contains_any(text, rules.progress),
    }
    rejected = T.pandas_or(T.contains_any(dsc, rules.rejected_description), T.contains_any(course, rules.rejected_course))
    if rules.missing == "pandas":
        condition = T.pandas_or(T.contains_any(text, rules.condition), T.contains_any(dsc, rules.condition))
    elif rules.missing == "symmetric":
        f = F.lit(False)
        condition = F.coalesce(T.contains_any(text, rules.condition), f) | F.coalesce(T.contains_any(dsc, rules.condition), f)
        topic = {k: F.coalesce(v, f) for k, v in topic.items()}
        rejected = F.coalesce(T.contains_any(dsc, rules.rejected_description), f) | F.coalesce(
            T.contains_any(course, rules.rejected_course), f
        )
    else:
        raise ValueError("missing must be 'pandas' or 'symmetric'")
    flagged = kept.select(
        "prv",
        F.col("Year").alias("ref_year"),
        "DecisionType",
        rejected.alias("dec_rejected"),
        condition.alias("dec_condition"),
        *[v.alias(k) for k, v in topic.items()],
    )
    return flagged.withColumn("dec_negative", F.col("dec_condition") | F.col("dec_rejected"))


def register_copies(register: DataFrame) -> DataFrame:
    """How many register rows list each ProviderID (exact text)."""
    return register.where(F.col("ProviderID").isNotNull()).groupBy("ProviderID").agg(
        F.count(F.lit(1)).alias("copies")
    )


def _with_copies(df: DataFrame, register: DataFrame) -> DataFrame:
    copies = register_copies(register)
    joined = df.join(copies, df["prv"] == copies["ProviderID"], "left").drop("ProviderID")
    return joined.withColumn("copies", F.coalesce(F.col("copies"), F.lit(1).cast("long")))


def decision_flags(decisions: DataFrame, register: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """One row per kept decision and matching register listing (once if none)."""
    rec = _with_copies(kept_records(decisions, rules), register)
    rep = rec.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return rep.select("prv", "ref_year", *FLAG_COLUMNS)


def count_expressions() -> dict[str, Column]:
    t = [F.coalesce(F.col(c), F.lit(False)) for c in ["dec_rejected", "dec_condition", *TOPICS]]
    any_adverse = t[0]
    for x in t[1:]:
        any_adverse = any_adverse | x
    return {
        "dec_any_adverse": any_adverse,
        "dec_formal_adverse": t[0] | t[1],
        **{c: F.col(c) for c in ["dec_rejected", "dec_condition", *TOPICS]},
    }


def countable_records(decisions: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """Kept records with an integer year and a provider, before the register join."""
    rec = kept_records(decisions, rules)
    return rec.where(F.col("prv").isNotNull() & T.is_digits(F.col("ref_year"))).withColumn(
        "ref_year", F.col("ref_year").try_cast("int")
    ).where(F.col("ref_year").isNotNull())


def _weighted(partial: DataFrame, register: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Multiply pre-aggregated per-prv counts by the prv's register copies and re-sum by ``keys``."""
    joined = _with_copies(partial, register)
    return joined.groupBy(*keys).agg(
        *[F.sum(F.col(c) * F.col("copies")).cast("long").alias(c) for c in cols]
    )


def decision_counts(decisions: DataFrame, register: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """Eight flag counts per (prv, ref_year, DecisionType), register repeats included."""
    keys = ["prv", "ref_year", "DecisionType"]
    partial = count_flags(countable_records(decisions, rules), keys, count_expressions())
    # Each key holds one prv, so multiplying by its copies needs no second aggregation.
    joined = _with_copies(partial, register)
    return joined.select(*keys, *[(F.col(c) * F.col("copies")).alias(c) for c in COUNT_COLUMNS])


def negative_keys(decisions: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """Distinct non-null (prv, year text, dec_negative); register repeats cannot add keys."""
    rec = kept_records(decisions, rules)
    return (
        rec.select("prv", "ref_year", "dec_negative")
        .where(F.col("prv").isNotNull() & F.col("ref_year").isNotNull() & F.col("dec_negative").isNotNull())
        .distinct()
    )


def year_quarantine(decisions: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    keys = negative_keys(decisions, rules)
    return keys.where(~T.is_digits(F.col("ref_year"))).select(
        "prv", F.col("ref_year").alias("year_text"), "dec_negative"
    )


def collapsed_counts(decisions: DataFrame, register: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """One negative flag per (prv, integer year): any negative record, and the record count."""
    rec = countable_records(decisions, rules).where(F.col("dec_negative").isNotNull())
    partial = rec.groupBy("prv", "ref_year").agg(
        F.bool_or("dec_negative").alias("dec_negative"), F.count(F.lit(1)).alias("records")
    )
    joined = _with_copies(partial, register)
    return joined.select("prv", "ref_year", "dec_negative", (F.col("records") * F.col("copies")).alias("records"))


def flag_totals_by_year(decisions: DataFrame, register: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """Records and flag counts per year over the counted records."""
    partial = count_flags(
        countable_records(decisions, rules), ["prv", "ref_year"], count_expressions(), records="records"
    )
    return _weighted(partial, register, ["ref_year"], ["records", *COUNT_COLUMNS])


def summary_by_sector(
    decisions: DataFrame, register: DataFrame, providers: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> DataFrame:
    """Distinct providers, records and adverse records per (TEQSA_type, year)."""
    e = count_expressions()
    partial = count_flags(
        countable_records(decisions, rules),
        ["prv", "ref_year"],
        {"formal_adverse": e["dec_formal_adverse"], "any_adverse": e["dec_any_adverse"]},
        records="records",
    )
    weighted = _with_copies(partial, register).select(
        "prv", "ref_year",
        *[(F.col(c) * F.col("copies")).alias(c) for c in ["records", "formal_adverse", "any_adverse"]],
    )
    dim = providers.select(F.col("prv").alias("_prv"), "TEQSA_type")
    sector = weighted.join(dim, weighted["prv"] == dim["_prv"], "left").drop("_prv")
    return sector.groupBy("TEQSA_type", "ref_year").agg(
        F.countDistinct("prv").alias("providers"),
        F.sum("records").cast("long").alias("records"),
        F.sum("formal_adverse").cast("long").alias("formal_adverse"),
        F.sum("any_adverse").cast("long").alias("any_adverse"),
    )


def publication_year(date_text: Column) -> Column:
    """Year of a ``DD/MM/YYYY`` publication date (the text after the last '/'); null if absent."""
    return F.substring_index(date_text, "/", -1)


def deliveries_by_publication_year(decisions: DataFrame, staging: str) -> list[tuple[str, DataFrame]]:
    """Split the records into the yearly deliveries in which they were published.

    The records are staged once under ``staging``, partitioned by publication year, so each
    delivery reads only its own partition.  Records without a date form their own delivery.
    Only the distinct years reach the driver.
    """
    year = publication_year(F.col("Date"))
    decisions.withColumn("published", F.when(year.rlike("^[0-9]{4}$"), year).otherwise("undated")).write.mode("overwrite").partitionBy(
        "published"
    ).parquet(staging)
    staged = decisions.sparkSession.read.schema(
        StructType([*decisions.schema, StructField("published", StringType())])
    ).parquet(staging)
    years = sorted(r[0] for r in staged.select("published").distinct().collect())
    return [(f"published-{y}", staged.where(F.col("published") == y).drop("published")) for y in years]


def register_duplicates(register: DataFrame) -> DataFrame:
    return (
        register.where(F.col("ProviderID").isNotNull())
        .groupBy("ProviderID")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("Category").alias("categories"))
        .where(F.col("rows") >= 2)
    )


def approx_decision_providers(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct providers with any kept decision, and with an adverse one, per year."""
    return counts.groupBy("ref_year").agg(
        F.approx_count_distinct("prv", rsd).alias("providers"),
        F.approx_count_distinct(F.when(F.col("dec_any_adverse") > 0, F.col("prv")), rsd).alias("adverse_providers"),
    )

