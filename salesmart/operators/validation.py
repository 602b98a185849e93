"""From raw text lines to classified, typed and deduplicated staging rows.

Raw lines carry the eight sales cells as text plus ``row_seq`` (arrival
order), ``source_file`` and usually ``loaded_at``. Nothing here reorders rows
or depends on partitioning: "first" always means the smallest ``row_seq``. Lines of
a file that was sent again share one, its old place, and follow ``line_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import NULL_TOKENS, normalize_nulls
from salesmart.functions.parsing import lenient_decimal, lenient_timestamp, line_revenue, truncate_to_int
from salesmart.functions.rules import REJECT_RULES, first_failing_rule
from salesmart.schemas import PRICE, SALES_COLUMNS, STAGING_KEY

TimeParser = Callable[[Column], Column]

# Columns of a typed (valid) line, in table order.
TYPED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "revenue",
    "source_file",
    "row_seq",
)

# Columns carried through from raw lines to staging and rejects when present.
CARRIED_COLUMNS = ("loaded_at", "line_no")


def parse_fields(raw: DataFrame, tokens: Iterable[str] = NULL_TOKENS, time: TimeParser = lenient_timestamp) -> DataFrame:
    """Null-normalise the sales cells and add the parsed values
    ``quantity_num``, ``unit_price_num``, ``customer_num`` (decimal(18,6)) and
    ``invoice_ts`` (timestamp_ntz). Unparseable text gives NULL.

    The values come out of a one-row array, so that each is parsed once a line. Spark
    would copy plain expressions into every filter and rule that uses them."""
    parsed = {
        "quantity_num": lenient_decimal(F.col("quantity")),
        "unit_price_num": lenient_decimal(F.col("unit_price")),
        "customer_num": lenient_decimal(F.col("customer_id")),
        "invoice_ts": time(F.col("invoice_date")),
    }
    cleaned = normalize_nulls(raw, SALES_COLUMNS, tokens).drop(*parsed)
    return cleaned.select("*", F.inline_outer(F.array(F.struct(*[value.alias(name) for name, value in parsed.items()]))))


def classify(raw: DataFrame, rules: Sequence = REJECT_RULES, tokens: Iterable[str] = NULL_TOKENS,
             time: TimeParser = lenient_timestamp) -> DataFrame:
    """Parsed lines plus ``reject_reason``: the first rule failed, or NULL. ``time``
    parses invoice times, for shops that write them in another way."""
    return parse_fields(raw, tokens, time).withColumn("reject_reason", first_failing_rule(rules))


def _carried(df: DataFrame) -> list[str]:
    return [c for c in CARRIED_COLUMNS if c in df.columns]


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: failing lines with their (null-normalised) text and reason.
    Never deduplicated: each raw line is its own row."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "row_seq", "source_file", *SALES_COLUMNS, "reject_reason", *_carried(classified)
    )


def typed_lines(classified: DataFrame) -> DataFrame:
    """Passing lines in staging types: quantity and customer number truncated
    toward zero, unit price rounded half-up to cents, revenue computed from the
    unrounded parsed values. Lines sharing a staging key all remain."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "invoice_no",
        "stock_code",
        "description",
        truncate_to_int(F.col("quantity_num")).alias("quantity"),
        F.col("invoice_ts").alias("invoice_date"),
        F.col("unit_price_num").cast(PRICE).alias("unit_price"),
        truncate_to_int(F.col("customer_num")).alias("customer_id"),
        "country",
        line_revenue(F.col("quantity_num"), F.col("unit_price_num")).alias("revenue"),
        "source_file",
        "row_seq",
        *_carried(classified),
    )


def arrival_order(df: DataFrame) -> list[str]:
    """The columns of ``df`` that tell in which order its rows arrived."""
    return [c for c in ("row_seq", "line_no") if c in df.columns]


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order``, by default that of arrival.

    ``row_number() == 1`` plans as a window group limit, which keeps one row per
    key inside every map task before the shuffle, so a key repeated millions of
    times costs one row per task in the exchange.
    """
    w = Window.partitionBy(*key).orderBy(*(order or arrival_order(df)))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def stage(raw: DataFrame, key: Sequence[str] = STAGING_KEY) -> DataFrame:
    """Staging rows: per staging key, the passing line that arrived first."""
    return keep_first(typed_lines(classify(raw)), key)


def insert_if_absent(batch: DataFrame, stored: DataFrame, key: Sequence[str] = STAGING_KEY,
                     order: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``batch`` to add to ``stored``: one per key not yet stored, the
    first by ``order``. Stored rows are never replaced."""
    fresh = keep_first(batch, key, order)
    return fresh.join(stored.select(*key), list(key), "left_anti")
