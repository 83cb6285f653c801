"""Schema drift detection for the provider's quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import strict_json, times
from tickloom.operators import quotes
from tickloom.operators.relational import evaluate_once, lookup_join
from tickloom.schemas import ARRIVAL_ORDER
from tickloom.sources.scratch import materialize

ABSENT = "absent"
# The jobs depend on these fields, so quotes that are missing them are counted too.
REQUIRED_FIELDS = tuple(
    quotes.QUOTE_FIELDS[name] for name in ("symbol", "price_text", "time_text")
)


def count_quote_shapes(messages: DataFrame, interval: int = times.HOUR) -> DataFrame:
    """Return the count (``n``) and first arrival (``first``) of each quote schema per ``period_start``.

    The schema, in ``shape``, is the sorted list of a quote's top-level fields with their JSON types.
    Messages that contain no quote are excluded.
    """
    decoded = quotes.decode(messages, ["symbol"], to_convert=["symbol"]).where(
        "envelope_ok"
    )
    with_schema = evaluate_once(
        decoded,
        "shape",
        strict_json.infer_first_object_schema(F.col("payload").cast("string")),
    )
    return with_schema.groupBy(
        times.window_start("arrival_ts", interval).alias("period_start"), "shape"
    ).agg(F.count("*").alias("n"), F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))


def detect_field_drift(
    messages: DataFrame,
    interval: int = times.HOUR,
    required: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Return the quote count, ``share`` of the period and first occurrence per period, field name and JSON type.

    ``is_new`` marks the first period in which a field appeared with a given type. A missing ``required``
    field is reported with the type ``ABSENT``. A feed has few distinct schemas, so they are counted first
    and only then exploded into fields.
    """
    schema_counts = materialize(count_quote_shapes(messages, interval))
    missing_names = F.array_except(
        F.lit(list(required)).cast("array<string>"), F.col("shape.name")
    )
    missing_fields = F.transform(
        missing_names,
        lambda name: F.struct(name.alias("name"), F.lit(ABSENT).alias("type")),
    )
    field_counts = (
        schema_counts.select(
            "period_start", "n", "first", F.inline(F.concat("shape", missing_fields))
        )
        .groupBy(
            "period_start",
            F.col("name").alias("field_name"),
            F.col("type").alias("json_type"),
        )
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    )
    period_totals = schema_counts.groupBy("period_start").agg(
        F.sum("n").alias("quotes")
    )
    # Each window partition has at most one row per period.
    first_period = F.min("period_start").over(
        Window.partitionBy("field_name", "json_type")
    )
    return lookup_join(field_counts, period_totals, ["period_start"]).select(
        "period_start",
        "field_name",
        "json_type",
        "n",
        (F.col("n") / F.col("quotes")).alias("share"),
        F.col("first.source_partition").alias("first_partition"),
        F.col("first.seq").alias("first_seq"),
        (F.col("period_start") == first_period).alias("is_new"),
    )
