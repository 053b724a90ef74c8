"""Statement feed: validation, quarantine, current values, restatement audit and label coverage.

The vendor delivers one row per line item and pull; a period is pulled again
later with restated figures. The current value of a figure is the row with
the latest pulled_at, then the greatest pull_id, then the greatest number
(null lowest). That rule is a maximum over a struct, so it aggregates
partially on the map side before the shuffle and is insensitive to the
order in which pulls arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerframe.functions.text import NUMBER_PATTERN, parse_number, strip_space
from peerframe.schemas import MAPPED_LINE_ITEMS, STATEMENT_NAMES

STATEMENT_KEY = ["ticker", "statement", "period_end", "line_item"]
CURRENT_COLUMNS = STATEMENT_KEY + ["value", "pulled_at", "pull_id"]


def rejection_reason(df: DataFrame) -> Column:
    """The first validation rule a landed statement row breaks, or null for a valid row."""
    value_ok = F.col("value").isNull() | strip_space(F.col("value")).rlike(NUMBER_PATTERN)
    return (
        F.when(~F.col("statement").isin(*STATEMENT_NAMES) | F.col("statement").isNull(),
               F.lit("unknown_statement"))
        .when(F.col("period_end").isNull(), F.lit("missing_period_end"))
        .when(~value_ok, F.lit("unparsable_value"))
    )


def validated(statements: DataFrame) -> DataFrame:
    """Landed rows with `reason` (null when valid) and the parsed `number`."""
    return statements.withColumn("reason", rejection_reason(statements)).withColumn(
        "number", parse_number(F.col("value"))
    )


def quarantine_rows(statements: DataFrame) -> DataFrame:
    """Every landed row that fails validation, unchanged, with the first reason that applies."""
    return (
        validated(statements)
        .filter(F.col("reason").isNotNull())
        .select(*[F.col(c) for c in statements.columns], "reason")
    )


def valid_rows(statements: DataFrame) -> DataFrame:
    """Valid landed rows with value replaced by its parsed number."""
    return (
        validated(statements)
        .filter(F.col("reason").isNull())
        .select(*STATEMENT_KEY, F.col("number").alias("value"), "pulled_at", "pull_id")
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Reduce parsed statement rows to the current row per key (idempotent, order-free)."""
    winner = F.max(F.struct("pulled_at", "pull_id", "value")).alias("w")
    return rows.groupBy(*STATEMENT_KEY).agg(winner).select(
        *STATEMENT_KEY, "w.value", "w.pulled_at", "w.pull_id"
    )


def current_statements(statements: DataFrame) -> DataFrame:
    """One current value per (ticker, statement, period_end, line_item) over all valid pulls."""
    return latest_per_key(valid_rows(statements))


def statement_restatements(statements: DataFrame) -> DataFrame:
    """Every figure a later pull changed: consecutive distinct versions whose numbers differ."""
    versions = valid_rows(statements).select(*STATEMENT_KEY, "pulled_at", "pull_id", "value").distinct()
    w = Window.partitionBy(*STATEMENT_KEY).orderBy(
        "pulled_at", "pull_id", F.col("value").asc_nulls_first()
    )
    return (
        versions.withColumn("old_value", F.lag("value").over(w))
        .withColumn("old_pulled_at", F.lag("pulled_at").over(w))
        .filter(F.col("old_pulled_at").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("value")))
        .select(
            *STATEMENT_KEY,
            "old_value",
            F.col("value").alias("new_value"),
            "old_pulled_at",
            F.col("pulled_at").alias("new_pulled_at"),
        )
    )


def mapped_pair(statement: Column, line_item: Column) -> Column:
    """True for the 17 (statement, label) pairs the panel uses."""
    cond = F.lit(False)
    for st, label in MAPPED_LINE_ITEMS:
        cond = cond | ((statement == st) & (line_item == label))
    return cond


def line_item_coverage(current: DataFrame) -> DataFrame:
    """Per (statement, line_item): distinct tickers, current rows, null values, and whether it is mapped."""
    return current.groupBy("statement", "line_item").agg(
        F.countDistinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    ).withColumn("mapped", mapped_pair(F.col("statement"), F.col("line_item")))


def label_suggestions(current: DataFrame, most_edits: int = 2) -> DataFrame:
    """Mapped labels at most `most_edits` characters away from each unmapped one, and the figures that a correction gains.

    Case and the width of white space don't count as edits. figures: current
    values under the unmapped label; recovered: those whose company and period
    have no value under the suggested one.
    """

    def plain(label: Column) -> Column:
        return F.lower(F.regexp_replace(strip_space(label), r"(?U)\s+", " "))

    unmapped = current.filter(~mapped_pair(F.col("statement"), F.col("line_item")))
    labels = unmapped.groupBy("statement", "line_item").agg(F.count("value").alias("figures"))
    mapped = F.array(*(F.struct(F.lit(st).alias("of"), F.lit(label).alias("suggestion")) for st, label in MAPPED_LINE_ITEMS))
    near = labels.select("*", F.inline(mapped)).filter(F.col("of") == F.col("statement")).drop("of")
    near = near.withColumn("edits", F.levenshtein(plain(F.col("line_item")), plain(F.col("suggestion"))))
    near = near.filter(F.col("edits") <= most_edits)
    present = current.filter("value is not null").select("ticker", "statement", "period_end", "line_item")
    known = present.withColumnRenamed("line_item", "suggestion")
    missing = present.join(near.select("statement", "line_item", "suggestion"), ["statement", "line_item"]).join(
        known, ["ticker", "statement", "period_end", "suggestion"], "left_anti"
    )
    key = ["statement", "line_item", "suggestion"]
    recovered = missing.groupBy(*key).agg(F.count(F.lit(1)).alias("recovered"))
    return near.join(recovered, key, "left").select(
        *key, "edits", "figures", F.coalesce("recovered", F.lit(0)).alias("recovered")
    )


def statement_pull_latency(statements: DataFrame) -> DataFrame:
    """Per (ticker, income period_end): first and last pull of its valid rows and days from period end to the first.

    Long latencies show vendors delivering annual figures late; a last pull
    long after the first shows restatements or backfills.
    """
    income = valid_rows(statements).filter(F.col("statement") == "income")
    return income.groupBy(F.col("ticker").alias("Ticker"), "period_end").agg(
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    ).withColumn(
        "latency_days", F.datediff(F.to_date("first_pulled_at"), F.col("period_end")).cast("int")
    )
