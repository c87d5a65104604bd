"""Token expressions against Python's own splitting, and decision rules on made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F

from edupanel.functions import text as T
from edupanel.plans import decisions as D
from edupanel.sources.schemas import PROVIDER_REGISTER, REGULATOR_DECISIONS

# Made-up titles, including tabs, non-breaking and ideographic spaces and short titles.
TITLES = [
    "Course accreditation approved 2 January 2012",
    "  Leading space title 3 May 2016",
    "Decision 2016",
    "One",
    "a b c d",
    "trailing spaces 1 June 2015   ",
    "tab\tseparated\ttitle 4 July\t2014",
    "nbsp title\u00a05\u00a0March\u00a02013",
    "ideographic\u3000gap 6 April 2018",
    "multi\nline title 7 May 2019",
    "date not known",
    "   ",
    "",
    None,
]


def python_parts(t):
    if t is None or not t.split():
        return None, None
    return t.rsplit(None, 3)[0], t.rsplit(None, 1)[-1]


def test_title_tokens_match_python_split(spark):
    df = spark.createDataFrame([(t,) for t in TITLES], "Title string")
    got = df.select("Title", T.drop_last_tokens(F.col("Title")).alias("d"), T.last_token(F.col("Title")).alias("y")).collect()
    for row in got:
        assert (row.d, row.y) == python_parts(row.Title), repr(row.Title)


def test_strip_matches_python_strip(spark):
    vals = [" PRV1 ", "\tPRV2", "PRV3\u00a0", "\u3000PRV4\u2003", "PRV 5", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    for row in df.select("v", T.strip_ws(F.col("v")).alias("s")).collect():
        assert row.s == (None if row.v is None else row.v.strip())


def decisions_frame(spark, rows):
    return spark.createDataFrame(rows, REGULATOR_DECISIONS)


def rec(title, text, course=None, pid="PRV1", typ="Decision", dtype="Accreditation"):
    return ("01/01/2016", title, text, course, pid, typ, dtype)


def test_decision_rules_on_worked_examples(spark):
    # Made-up decision records covering each rule.
    rows = [
        rec("Renewal granted 3 May 2016", "Two conditions on attrition"),
        rec("Conditions imposed 3 May 2016", None),
        rec("Application rejected 9 July 2014", "Routine"),
        rec("Course approved 2 March 2017", "Professional practice"),
        rec("Revised notice 2 March 2017", "Routine"),
        rec("Extension granted 1 June 2015", "Routine"),
        rec(None, "Routine"),
        rec("Course approved date not known", "Routine"),
        rec("Course approved 2 March 2017", "Routine", typ="Notice"),
        rec("Course approved 2 March 2017", "Routine", dtype="  Re-registration\t"),
        rec("Course approved 2 March 2017", "Routine", course="CRS1 - rejected", pid=" PRV2\t"),
    ]
    register = spark.createDataFrame([("PRV2", "x", "a"), ("PRV2", "x", "b")], PROVIDER_REGISTER)
    got = D.decision_flags(decisions_frame(spark, rows), register).collect()
    by = [r.asDict() for r in got]
    assert len(by) == 8 + 1  # the last record repeats once per register listing
    r1 = by[0]
    assert (r1["ref_year"], r1["dec_condition"], r1["dec_attrition"], r1["dec_negative"]) == ("2016", True, True, True)
    r2 = by[1]
    assert r2["dec_condition"] is False and r2["dec_negative"] is False and r2["dec_staff_ratio"] is None
    assert by[2]["dec_rejected"] is True and by[2]["dec_negative"] is True
    assert by[3]["dec_sessional"] is True and by[3]["dec_negative"] is False
    assert by[4]["dec_rejected"] is True
    assert by[5]["ref_year"] == "known"
    assert by[6]["dec_negative"] is False
    assert [r["prv"] for r in by[7:]] == ["PRV2", "PRV2"] and by[7]["dec_rejected"] is True

    sym = {r.ref_year: r for r in D.decision_flags(decisions_frame(spark, rows[1:2]), register, D.SYMMETRIC_RULES).collect()}
    assert sym["2016"].dec_condition is True and sym["2016"].dec_staff_ratio is False

    counts = D.decision_counts(decisions_frame(spark, rows), register).collect()
    assert all(r.ref_year is not None for r in counts)
    total = {(r.prv, r.ref_year, r.DecisionType): r for r in counts}
    prv2 = total[("PRV2", 2017, "Accreditation")]
    assert prv2.dec_rejected == 2 and prv2.dec_formal_adverse == 2
    for r in counts:
        assert max(r.dec_rejected, r.dec_condition) <= r.dec_formal_adverse <= r.dec_rejected + r.dec_condition
        assert r.dec_any_adverse >= max(r.dec_formal_adverse, r.dec_staff_ratio, r.dec_sessional, r.dec_attrition, r.dec_progress)

    quarantine = D.year_quarantine(decisions_frame(spark, rows)).collect()
    assert [(q.prv, q.year_text) for q in quarantine] == [("PRV1", "known")]


def test_counts_equal_flags_rolled_up(spark, mid_dir):
    from edupanel.sources.tables import Tables

    t = Tables(spark, mid_dir)
    flags = D.decision_flags(t.regulator_decisions(), t.provider_register())
    counts = D.decision_counts(t.regulator_decisions(), t.provider_register())
    n_flags = flags.where(F.col("ref_year").rlike("^[0-9]+$") & F.col("prv").isNotNull()).count()
    totals = D.flag_totals_by_year(t.regulator_decisions(), t.provider_register())
    assert totals.agg(F.sum("records")).collect()[0][0] == n_flags
    a = counts.agg(F.sum("dec_rejected")).collect()[0][0]
    b = totals.agg(F.sum("dec_rejected")).collect()[0][0]
    assert a == b
