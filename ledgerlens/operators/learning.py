"""Models learned from the spend history: expense-type suggestions and amount anomalies.

Both are built from grouped counts and robust statistics with built-in
aggregates, so training is a few aggregations and scoring is a few joins on
tables with one row per context; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Contexts used to suggest a type, from the most to the least specific; the
# first one that differs clearly from the overall mix decides.
TYPE_CONTEXTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("vendor_area_band", ("vendor", "area_id", "amount_band")),
    ("vendor_area", ("vendor", "area_id")),
    ("vendor", ("vendor",)),
    ("area_band", ("area_id", "amount_band")),
    ("area", ("area_id",)),
    ("overall", ()),
)
# Labelled rows of the overall mix that each context's own history is blended with.
PRIOR_ROWS = 5
# One-sided 99% z value for "this context's type is more common than overall".
SIGNIFICANCE_Z = 2.33

# Robust z-score cut-off for outlier flags (Iglewicz and Hoaglin's 3.5), and the
# ratios of the interquartile and 10-90% ranges to the standard deviation of
# normal data, used to turn those ranges into a spread.
ROBUST_Z_LIMIT = 3.5
IQR_SCALE = 1.349
DECILE_SCALE = 2.563
# Amounts of the wider group that each group's own history is blended with.
PRIOR_HISTORY = 20
# Quantile sketches per (area, type) group: rank error 1/1000 is ample for a
# z-score cut-off and keeps each group's buffer small.
SKETCH_ACCURACY = 1_000


def amount_band(amount: Column) -> Column:
    """Order of magnitude of an amount (…, 2 for hundreds, 3 for thousands), -1 for 0 or NULL."""
    return F.coalesce(F.floor(F.log10(F.abs(amount.cast("double")))).cast("int"), F.lit(-1))


def _labelled(spend: DataFrame) -> DataFrame:
    """Rows whose type is present and not blank: the training examples."""
    return spend.filter(F.col("expense_type").isNotNull() & (F.trim(F.col("expense_type")) != ""))


def fit_type_model(history: DataFrame) -> dict[str, DataFrame]:
    """Per context: its most frequent type, the type's share and the context's support.

    The history is read once, into counts per finest context; the others add those up.
    """
    finest = TYPE_CONTEXTS[0][1]
    examples = _labelled(history).withColumn("amount_band", amount_band(F.col("amount")))
    cells = materialize(examples.groupBy(*finest, "expense_type").agg(F.count(F.lit(1)).alias("n")))
    model = {}
    for name, keys in TYPE_CONTEXTS:
        counts = cells.groupBy(*keys, "expense_type").agg(F.sum("n").alias("n"))
        best = counts.groupBy(*keys).agg(
            F.max(F.struct("n", F.col("expense_type"))).alias("top"), F.sum("n").alias("support")
        )
        model[name] = best.select(
            *keys,
            F.col("top.expense_type").alias(f"{name}_type"),
            (F.col("top.n") / F.col("support")).alias(f"{name}_share"),
            F.col("support").alias(f"{name}_support"),
        )
    return model


def suggest_types(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Each row with ``suggested_type``, its ``confidence`` and the deciding ``basis``.

    A context decides only when its most frequent type is significantly more
    frequent there than the overall most frequent type is overall (one-sided
    binomial test at ``SIGNIFICANCE_Z``), so contexts whose history carries no
    signal fall back to the overall type instead of fitting noise. Its share is
    first drawn towards the overall one as if ``PRIOR_ROWS`` more rows had the
    overall mix, so a context of a few rows needs no cut-off.
    """
    overall = model["overall"].first()
    base_type = overall["overall_type"] if overall is not None else None
    base_share = float(overall["overall_share"]) if overall is not None else 0.0
    scored = rows.withColumn("amount_band", amount_band(F.col("amount")))
    decided_type, decided_share, decided_basis = [], [], []
    for name, keys in TYPE_CONTEXTS:
        if not keys:
            continue
        scored = scored.join(model[name], list(keys), "left")
        support = F.col(f"{name}_support")
        margin = F.lit(SIGNIFICANCE_Z) * F.sqrt(F.lit(base_share * (1 - base_share)) / support)
        share = (F.col(f"{name}_share") * support + PRIOR_ROWS * base_share) / (support + PRIOR_ROWS)
        ok = share - F.lit(base_share) > margin
        decided_type.append(F.when(ok, F.col(f"{name}_type")))
        decided_share.append(F.when(ok, F.col(f"{name}_share")))
        decided_basis.append(F.when(ok, F.lit(name)))
    extra = [c for name, keys in TYPE_CONTEXTS if keys for c in (f"{name}_type", f"{name}_share", f"{name}_support")]
    return (
        scored.withColumn("suggested_type", F.coalesce(*decided_type, F.lit(base_type)))
        .withColumn("confidence", F.round(F.coalesce(*decided_share, F.lit(base_share)), 4))
        .withColumn("basis", F.coalesce(*decided_basis, F.lit("overall")))
        .drop(*extra, "amount_band")
    )


def expense_type_suggestion(spend: DataFrame) -> DataFrame:
    """A suggested type for every expense without one, learned from typed expenses."""
    model = fit_type_model(spend)
    unclassified = spend.filter(F.col("expense_type").isNull()).select("expense_id", "vendor", "area_id", "amount")
    return suggest_types(model, unclassified).select(
        "expense_id", "vendor", "area_id", "amount", "suggested_type", "confidence", "basis"
    )


def _amount_statistics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Median and robust spread of the log amounts of each group, from one pass of mergeable sketches."""
    q = F.col("_q")
    spread = F.when(q[3] > q[1], (q[3] - q[1]) / IQR_SCALE).when(q[4] > q[0], (q[4] - q[0]) / DECILE_SCALE)
    return (
        rows.groupBy(*keys)
        .agg(
            F.percentile_approx("_log", [0.1, 0.25, 0.5, 0.75, 0.9], SKETCH_ACCURACY).alias("_q"),
            F.count("_log").alias("history"),
        )
        .select(*keys, q[2].alias("median"), spread.alias("spread"), "history")
    )


def amount_anomaly_flags(
    spend: DataFrame, keys: Sequence[str] = ("area_id", "expense_type"), limit: float = ROBUST_Z_LIMIT
) -> DataFrame:
    """Every parsed amount scored against its (area, type) history.

    The score is a robust z-score of the log amount: its distance from the
    median over a robust spread, the interquartile range divided by 1.349 (the
    ratio for normal data), or the 10-90% range divided by 2.563 when the
    quartiles coincide. A score beyond ``limit`` flags the row as ``high`` or
    ``low``; amounts of zero or below are flagged ``non_positive``.

    A group's median and spread are blended with those of all amounts of its
    last key (the type), and these with the overall ones, each weighted by its
    number of amounts against ``PRIOR_HISTORY``. So a group of three amounts is
    judged mostly by its type, a large one by itself, and none is left out.

    The statistics come from mergeable quantile sketches, so a group holding a
    third of all rows is summarised without gathering it in one task; the rows
    then meet tables of one row per group, whose join AQE plans by their
    measured size. NULL keys form their own groups.
    """
    rows = spend.filter(F.col("amount").isNotNull()).withColumn(
        "_log", F.when(F.col("amount") > 0, F.log10(F.col("amount").cast("double")))
    )
    overall = _amount_statistics(rows, []).first()
    median, spread = F.lit(overall["median"]).cast("double"), F.lit(overall["spread"]).cast("double")
    joined = rows
    for level, own in enumerate((keys[-1:], keys)):
        stats = _amount_statistics(rows, own).select(
            *[F.col(key).alias(f"_{level}_{key}") for key in own],
            F.struct("median", "spread", "history").alias(f"_{level}"),
        )
        same = [F.col(key).eqNullSafe(F.col(f"_{level}_{key}")) for key in own]
        joined = joined.join(stats, same, "left")
        history = F.col(f"_{level}.history")
        weight = history / (history + PRIOR_HISTORY)
        median = F.coalesce(weight * F.col(f"_{level}.median") + (1 - weight) * median, median)
        spread = F.coalesce(weight * F.col(f"_{level}.spread") + (1 - weight) * spread, spread, F.col(f"_{level}.spread"))
    scored = joined.withColumn("_median", median).withColumn("robust_z", (F.col("_log") - median) / spread)
    z = F.col("robust_z")
    reason = F.when(F.col("amount") <= 0, "non_positive").when(z > limit, "high").when(z < -limit, "low")
    return scored.select(
        "expense_id", *keys, "amount",
        F.round(F.pow(F.lit(10.0), F.col("_median")), 2).alias("typical_amount"),
        F.round(z, 3).alias("robust_z"),
        F.coalesce(F.col("_1.history"), F.lit(0)).alias("history"),
        reason.isNotNull().alias("is_anomaly"),
        reason.alias("reason"),
    )
