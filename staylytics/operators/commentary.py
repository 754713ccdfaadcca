"""Generate report commentary: build prompts, call a language model and join its replies to the reports."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.formatting import (
    currency_symbol,
    format_date,
    format_change,
    format_currency,
    coalesce_text,
)
from staylytics.functions.text import strip
from staylytics.functions.workers import make_self_contained
from staylytics.operators.comparisons import PERIOD_MONTH_OFFSETS, pct_change_from
from staylytics.operators.kpis import PROPERTY_MONTH_KEY
from staylytics.operators.reports import format_metric
from staylytics.sources.scratch import checkpoint

# A callable that takes a system prompt and a user prompt, and returns the commentary or raises.
TextModel = Callable[[str, str], str]

SYSTEM_PROMPT = (
    "You write the monthly commentary for the owner of a rental property, from the figures given. "
    "Write three paragraphs of plain prose, about 250 words in all. Quote the numbers, say openly "
    "what fell, and close with one thing the owner could do next."
)

# Prompt template fragments, and the fallback notice for missing commentary.
PROMPT_HEADER = (
    "Property: %s, %s\nMonth: %s\n\nMetric | This | Prev month (Δ) | Last year (Δ)"
)
PROMPT_METRIC_LABELS = {
    "room_revenue": "Revenue",
    "occupancy_rate": "Occupancy",
    "adr": "ADR",
    "revpar": "RevPAR",
    "bookings": "Bookings",
    "alos": "ALOS nights",
}
PROMPT_SOURCES_HEADER = "\nSource mix (revenue):"
PROMPT_FOOTER = "\nWrite the 3 paragraphs now."
MISSING_VALUE_TEXT = "n/a"
FALLBACK_NOTICE = "Performance commentary for %s was unavailable for %s. Please refer to the KPI and P&L tables above."


def _format_prompt_cell(period: str, metric: str) -> Column:
    formatted_value = coalesce_text(
        format_metric(period, metric, places=0), MISSING_VALUE_TEXT
    )
    if metric != "room_revenue" or period == "this":
        return formatted_value
    return F.format_string(
        "%s (%s)",
        formatted_value,
        coalesce_text(
            format_change(pct_change_from(period, metric)), MISSING_VALUE_TEXT
        ),
    )


def commentary_inputs(report_data: DataFrame, max_sources: int = 5) -> DataFrame:
    """Format each report's metrics as a compact prompt in `digest`, with money in whole units to save tokens."""

    def format_source_line(item: Column) -> Column:
        revenue = coalesce_text(
            format_currency(item["revenue"], F.col("symbol"), places=0),
            MISSING_VALUE_TEXT,
        )
        return F.format_string("  %s: %s", item["source"], revenue)

    metric_lines = (
        F.concat_ws(
            " | ",
            F.lit(label),
            *(_format_prompt_cell(period, metric) for period in PERIOD_MONTH_OFFSETS),
        )
        for metric, label in PROMPT_METRIC_LABELS.items()
    )
    prompt = F.concat_ws(
        "\n",
        F.format_string(
            PROMPT_HEADER,
            "name",
            coalesce_text("location", ""),
            format_date("month", "month"),
        ),
        *metric_lines,
        F.lit(PROMPT_SOURCES_HEADER),
        F.transform(F.slice("sources", 1, max_sources), format_source_line),
        F.lit(PROMPT_FOOTER),
    )
    return report_data.withColumn("symbol", currency_symbol(F.col("currency"))).select(
        *PROPERTY_MONTH_KEY, prompt.alias("digest")
    )


def render_template_commentary(report_data: DataFrame) -> DataFrame:
    """Render a three-paragraph template with each report's metrics, for use when no language model is available."""
    revenue, occupancy, adr, revpar, bookings, alos = (
        {period: _format_prompt_cell(period, metric) for period in PERIOD_MONTH_OFFSETS}
        for metric in PROMPT_METRIC_LABELS
    )
    top_source = F.get("sources", 0)
    top_source_revenue = coalesce_text(
        format_currency(top_source["revenue"], F.col("symbol"), places=0),
        MISSING_VALUE_TEXT,
    )
    commentary = F.format_string(
        "Revenue was %s, against %s the month before and %s a year earlier.\n\n"
        "Occupancy went from %s to %s and the average daily rate from %s to %s, which makes %s per available room. "
        "Bookings went from %s to %s, and the average stay in nights was %s.\n\n%s %s",
        *revenue.values(),
        *(
            occupancy["prev"],
            occupancy["this"],
            adr["prev"],
            adr["this"],
            revpar["this"],
        ),
        *(bookings["prev"], bookings["this"], alos["this"]),
        F.when(top_source.isNull(), "No channel sold a night.").otherwise(
            F.format_string(
                "The largest channel was %s, with %s.",
                top_source["source"],
                top_source_revenue,
            )
        ),
        F.when(
            F.col("this.kpis.room_revenue") < F.col("prev.kpis.room_revenue"),
            "As revenue fell, consider lower rates for the empty nights of the next two weeks.",
        ).otherwise(
            "Consider inviting returning guests to book direct, which saves the commission."
        ),
    )
    with_symbol = report_data.withColumn("symbol", currency_symbol(F.col("currency")))
    return with_symbol.select(*PROPERTY_MONTH_KEY, commentary.alias("commentary"))


def _call_model_with_retries(
    model: TextModel, prompt: str, max_attempts: int, pause: float
) -> tuple[str | None, str | None]:
    """Call `model` with exponential backoff. Return (reply, None), or (None, last error) if every attempt fails."""
    for attempt in range(max_attempts):
        time.sleep(pause * (2**attempt - 1))
        try:
            return model(SYSTEM_PROMPT, prompt), None
        except Exception as error:
            last_error = f"{type(error).__name__}: {error}"
    return None, last_error


def generate_commentary(
    prompts: DataFrame,
    model: TextModel,
    received_at: datetime,
    concurrency_per_task: int = 4,
    max_attempts: int = 3,
    pause: float = 1.0,
) -> DataFrame:
    """Call `model` for each prompt on the executors and return `commentary_replies` rows.

    A call that exhausts its retries produces a row with an `error_message` instead of failing the job.
    The result is checkpointed so that downstream actions do not repeat paid model calls.
    """

    def generate_replies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(concurrency_per_task) as pool:
            for batch in batches:
                results = pool.map(
                    lambda prompt: _call_model_with_retries(
                        model, prompt, max_attempts, pause
                    ),
                    batch["digest"],
                )
                yield batch.drop(columns="digest").join(
                    pd.DataFrame(results, columns=["reply_text", "error_message"])
                )

    # Prompts are small but model calls are slow, so repartition across all cores regardless of data size.
    repartitioned = prompts.repartition(
        prompts.sparkSession.sparkContext.defaultParallelism, *PROPERTY_MONTH_KEY
    )
    replies = repartitioned.select(*PROPERTY_MONTH_KEY, "digest").mapInPandas(
        make_self_contained(generate_replies),
        "property_id string, month date, reply_text string, error_message string",
    )
    with_timestamp = replies.withColumn("received_at", F.lit(received_at))
    return checkpoint(
        with_timestamp.withColumn(
            "reply_id", F.xxhash64(*PROPERTY_MONTH_KEY, "received_at")
        )
    )


def attach_commentary(reports: DataFrame, replies: DataFrame) -> DataFrame:
    """Add `commentary`, `paragraphs` and `is_fallback` to rows with `property_id`, `name` and `month`.

    Use the latest reply that has text and no error, or `FALLBACK_NOTICE` if there is none.
    """
    latest_replies = (
        replies.where("error_message IS NULL AND reply_text IS NOT NULL")
        .groupBy(*PROPERTY_MONTH_KEY)
        .agg(
            strip(F.max_by("reply_text", F.struct("received_at", "reply_id"))).alias(
                "reply"
            )
        )
    )
    fallback_notice = F.format_string(
        FALLBACK_NOTICE, "name", format_date("month", "month")
    )
    return (
        reports.join(latest_replies, PROPERTY_MONTH_KEY, "left")
        .withColumns(
            {
                "commentary": F.coalesce("reply", fallback_notice),
                "is_fallback": F.isnull("reply"),
            }
        )
        .withColumn("paragraphs", F.split("commentary", "\n\n"))
        .drop("reply")
    )


def explode_commentary_paragraphs(reports: DataFrame) -> DataFrame:
    """Explode the output of `attach_commentary` into one numbered row per paragraph."""
    paragraphs = reports.select(
        "property_id",
        F.posexplode_outer("paragraphs").alias("place", "paragraph"),
        "is_fallback",
    )
    return paragraphs.selectExpr(
        "property_id", "place + 1 AS paragraph_no", "paragraph", "is_fallback"
    )
