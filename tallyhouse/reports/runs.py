"""Run log reports. These avoid plain window functions because runs may be skewed to one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, struct

from tallyhouse.operators.ordered import running, values_at_ranks
from tallyhouse.sources.run_log import ERROR, SUCCESS


def newest_first(log: DataFrame) -> DataFrame:
    """Return the full log with `row_no` assigned in descending `log_id` order."""
    numbered = running(log, [], [desc("log_id")], {"row_no": lit(1)})
    return numbered.select("row_no", *log.columns)


def job_stats(log: DataFrame) -> DataFrame:
    """Aggregate run counts, outcomes, loaded rows and durations per day and table.

    Negative durations are ignored.
    """
    group_cols = ["run_date", "table_name"]
    duration_micros = "(end_time - start_time) div INTERVAL '0.000001' SECOND"
    runs = log.selectExpr(
        "date(start_time) AS run_date",
        "table_name",
        "status",
        "records_count",
        f"if(end_time >= start_time, {duration_micros}, NULL) AS micros",
    )
    stats = runs.groupBy(group_cols).agg(
        count("*").alias("runs"),
        expr(f"count_if(status = '{SUCCESS}') AS successes"),
        expr(f"count_if(status = '{ERROR}') AS errors"),
        expr(
            f"nvl(sum(records_count) FILTER (WHERE status = '{SUCCESS}'), 0) AS records_loaded"
        ),
        expr("max(micros) / 1e6 AS max_seconds"),
    )
    median_ranks = {"lower": "(n + 1) div 2", "upper": "n div 2 + 1"}
    medians = values_at_ranks(runs, group_cols, "micros", median_ranks).selectExpr(
        f"struct({', '.join(group_cols)}) AS of",
        "(lower + upper) / 2e6 AS median_seconds",
    )
    return stats.join(medians, struct(*group_cols) == col("of"), "left").select(
        *stats.columns[:-1], "median_seconds", "max_seconds"
    )


def outages(log: DataFrame) -> DataFrame:
    """Return each table's failure streaks with the start time of the next successful run."""
    completed_filter = f"table_name IS NOT NULL AND status IN ('{SUCCESS}', '{ERROR}')"
    completed_runs = log.filter(completed_filter).selectExpr(
        "table_name",
        "start_time",
        "log_id",
        f"status = '{ERROR}' AS failed",
        f"if(status = '{ERROR}', message, NULL) AS message",
    )
    sum_exprs = {"successes": expr("int(NOT failed)")}
    # Gaps and islands: a failure streak and the success ending it share a count of prior successes.
    return (
        running(completed_runs, ["table_name"], ["start_time", "log_id"], sum_exprs)
        .groupBy("table_name", expr("successes - int(NOT failed) AS streak"))
        .agg(
            expr("min(struct(start_time, log_id, message)) AS first"),
            count_if("failed").alias("failed_runs"),
            expr("min(start_time) FILTER (WHERE NOT failed) AS recovered_at"),
        )
        .filter("failed_runs > 0")
        .selectExpr(
            "table_name",
            "first.log_id AS first_log_id",
            "first.start_time AS first_failed_at",
            "first.message AS first_message",
            "failed_runs",
            "recovered_at",
        )
    )
