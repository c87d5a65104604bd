"""Composition of a measure across categories: conditional sums, shares, dominance, diversity.

All operators stay row-local after one grouped aggregation: categories become columns through
conditional sums (a pivot with a fixed category list), so a group's dominant category, its
share and the diversity indices are plain column arithmetic instead of a window over a second
shuffle.  Skewed keys are harmless because the aggregation combines map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.functions.numeric import safe_div


def conditional_sum(category: Column, label: str, value: Column) -> Column:
    """Sum of ``value`` over rows whose category equals ``label`` exactly; 0 when none."""
    return F.coalesce(F.sum(F.when(category == F.lit(label), value)), F.lit(0.0))


def category_sums(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    labels: Sequence[tuple[str, str]],
    *,
    require_category: bool = True,
) -> DataFrame:
    """One row per key with one summed column per ``(label, column_name)`` pair.

    Rows whose category is not in ``labels`` count nowhere.  With ``require_category`` only
    keys having at least one non-null category are output.
    """
    src = df.where(F.col(category).isNotNull()) if require_category else df
    cat, val = F.col(category), F.col(value)
    return src.groupBy(*keys).agg(
        *[conditional_sum(cat, label, val).alias(name) for label, name in labels]
    )


def two_way_share(part: Column, rest: Column) -> Column:
    """``part / (part + rest)``, and 0 when the denominator is 0."""
    return F.coalesce(safe_div(part, part + rest), F.lit(0.0))


def category_share(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    part: str,
    rest: str,
    name: str,
) -> DataFrame:
    """Share of category ``part`` in ``part`` plus ``rest`` per key; other categories ignored."""
    sums = category_sums(df, keys, category, value, [(part, "_part"), (rest, "_rest")])
    return sums.select(*keys, two_way_share(F.col("_part"), F.col("_rest")).alias(name))


def mix_columns(
    columns: Sequence[str],
    *,
    total: str,
    top_prop: str,
    entropy: str,
    gini: str,
    ties: str,
) -> dict[str, Column]:
    """Expressions describing the mix of the wide columns ``columns`` on one row.

    * ``total``: their sum;
    * ``ties``: array of the column names equal to the row maximum, in column order,
      empty when the maximum is 0;
    * ``top_prop``: the maximum over the total;
    * ``entropy``: ``-sum(p * log2 p)`` over positive shares, in bits;
    * ``gini``: ``sum(p * (1 - p))`` over non-zero shares (impurity).

    Shares are null (and so are the three indices) when the total is 0.
    """
    vals = [F.col(c) for c in columns]
    tot = sum(vals[1:], vals[0])
    mx = F.greatest(*vals)
    shares = [safe_div(v, F.col(total)) for v in vals]
    ent_terms = [F.when(p > 0, -p * F.log2(p)).otherwise(F.lit(0.0)) for p in shares]
    gini_terms = [F.when(v != 0, p * (F.lit(1.0) - p)).otherwise(F.lit(0.0)) for v, p in zip(vals, shares)]
    nonzero_total = F.col(total) != 0
    tied = F.filter(
        F.array(*[F.when(v == mx, F.lit(c)) for v, c in zip(vals, columns)]),
        lambda x: x.isNotNull(),
    )
    return {
        total: tot,
        "__max": mx,
        top_prop: safe_div(mx, F.col(total)),
        entropy: F.when(nonzero_total, sum(ent_terms[1:], ent_terms[0])),
        gini: F.when(nonzero_total, sum(gini_terms[1:], gini_terms[0])),
        ties: F.when(mx != 0, tied).otherwise(F.array().cast("array<string>")),
    }


def dominant_mix(
    wide: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    category: str,
    total: str,
    top_prop: str,
    entropy: str,
    gini: str,
    ties: str = "all",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Dominant category and diversity of a wide composition table.

    One row per key and dominant column; ``ties='all'`` gives every column equal to the
    maximum its own row, ``ties='first'`` only the first in column order.  Keys whose maximum
    is 0 are dropped unless ``keep_unmatched``, which keeps them once with a null category.
    """
    exprs = mix_columns(columns, total=total, top_prop=top_prop, entropy=entropy, gini=gini, ties="__ties")
    step1 = wide.select(*keys, *[F.col(c) for c in columns], exprs[total].alias(total))
    step2 = step1.select(
        *keys,
        exprs["__ties"].alias("__ties"),
        F.col(total),
        exprs[top_prop].alias(top_prop),
        exprs[entropy].alias(entropy),
        exprs[gini].alias(gini),
    )
    if ties == "first":
        step2 = step2.withColumn("__ties", F.slice("__ties", 1, 1))
    elif ties != "all":
        raise ValueError("ties must be 'all' or 'first'")
    explode = F.explode_outer if keep_unmatched else F.explode
    return step2.select(*keys, explode("__ties").alias(category), total, top_prop, entropy, gini)
