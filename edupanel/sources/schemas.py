"""Declared schemas of the raw tables, in the column order they are delivered.

Readers select columns by these names and cast to these types; nothing is inferred.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

PROVIDERS = _schema(
    ("provider_name", S), ("provider_code", L), ("prv", S), ("affiliation", S),
    ("affil_status", S), ("profit", S), ("type", S), ("ownership", S), ("TEQSA_type", S),
)

STUDENT_LOAD = _schema(
    ("provider_code", L), ("ref_year", I), ("code_year", S), ("Course_level", S),
    ("citizenship", S), ("primary_BFOE", S), ("EFTSL", D),
)

ACADEMIC_STAFF = _schema(
    ("ref_year", I), ("provider_code", L), ("code_year", S), ("provider_name", S),
    ("tab1_academic_FTE", D), ("tab2_academic_FTE", D), ("tab3_senior_FTE", D),
    ("tab3_senior_headcount_mod", D), ("tab3_senior_headcount", S),
)

SUCCESS_RATE_OVERALL = _schema(
    ("provider_code", L), ("ref_year", I), ("code_year", S), ("provider_name", S),
    ("success_rate", D),
)

SUCCESS_RATE = _schema(("code_year", S), ("success_rate", D))
ATTRITION_RATE = _schema(("code_year", S), ("attrition_rate", D))

SECTOR_AVERAGES = _schema(
    ("TEQSA_type", S), ("ref_year", I), ("ssr_all_type_avg", D),
    ("ssr_salaried_type_avg", D), ("sessional_prop_type_avg", D),
)

REGULATOR_DECISIONS = _schema(
    ("Date", S), ("Title", S), ("Text", S), ("CourseID", S), ("ProviderID", S),
    ("Type", S), ("DecisionType", S),
)

PROVIDER_REGISTER = _schema(("ProviderID", S), ("ProviderName", S), ("Category", S))

SCHEMAS: dict[str, StructType] = {
    "providers": PROVIDERS,
    "student_load": STUDENT_LOAD,
    "academic_staff": ACADEMIC_STAFF,
    "success_rate_overall": SUCCESS_RATE_OVERALL,
    "success_rate_domestic": SUCCESS_RATE,
    "success_rate_international": SUCCESS_RATE,
    "attrition_rate_overall": ATTRITION_RATE,
    "attrition_rate_domestic": ATTRITION_RATE,
    "attrition_rate_international": ATTRITION_RATE,
    "sector_averages": SECTOR_AVERAGES,
    "regulator_decisions": REGULATOR_DECISIONS,
    "provider_register": PROVIDER_REGISTER,
}
