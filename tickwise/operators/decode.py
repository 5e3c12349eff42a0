"""Tick-message decoding and rejects.

A tick message's value is UTF-8 JSON ``{"symbol","price","volume","timestamp","raw"}``.
Decoding is strict about JSON types: the symbol must be a string, the price a
JSON number, the volume and timestamp JSON integers. Anything else is a
reject with a reason, so one bad message can never fail a sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import (
    epoch_ms_to_second,
    is_integer_kind,
    is_number_kind,
    json_kind,
    strict_json,
)

# Reject reasons of tick messages, in the order the checks run.
TICK_REJECT_REASONS = ("not_json", "no_symbol", "bad_price", "bad_volume", "bad_time")


def _checked(messages: DataFrame) -> DataFrame:
    """Parse each value once and add ``_v`` (the JSON) and ``reason`` (null when usable)."""
    text = F.col("value").cast("string")
    parsed = F.when(F.is_valid_utf8(text) & text.rlike(r"^\s*\{"), strict_json(text))
    # The parse sits in a generator so that filters on the checks stop above it;
    # pushed below a projection they would inline, and repeat, the parse.
    cols = [c for c in messages.columns]
    df = messages.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols],
                                                   parsed.alias("_v")))))
    v = F.col("_v")
    time_ms = F.try_variant_get(v, "$.timestamp", "bigint")
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~F.coalesce(json_kind(v, "$.symbol") == "STRING", F.lit(False)), F.lit("no_symbol"))
        .when(~F.coalesce(is_number_kind(json_kind(v, "$.price")), F.lit(False)), F.lit("bad_price"))
        .when(~F.coalesce(is_integer_kind(json_kind(v, "$.volume")), F.lit(False)), F.lit("bad_volume"))
        .when(~F.coalesce(is_integer_kind(json_kind(v, "$.timestamp")), F.lit(False)), F.lit("bad_time"))
        .when(epoch_ms_to_second(time_ms).isNull(), F.lit("bad_time"))
    )
    return df.withColumn("reason", reason)


def _tick_columns(v: Column) -> list[Column]:
    time_ms = F.try_variant_get(v, "$.timestamp", "bigint")
    return [
        F.try_variant_get(v, "$.symbol", "string").alias("symbol"),
        F.try_variant_get(v, "$.price", "double").alias("price"),
        F.try_variant_get(v, "$.volume", "bigint").alias("volume"),
        epoch_ms_to_second(time_ms).alias("timestamp"),
    ]


def decode_ticks(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed ticks ``symbol, price, volume, timestamp`` from tick messages.

    ``timestamp`` is the event time floored to the second in UTC. Unknown
    fields and ``raw`` are ignored; symbols pass through exactly as sent.
    Columns named in ``keep`` (the message identity by default) are carried
    through for ordering and lineage.
    """
    checked = _checked(messages.select("value", *keep))
    return (checked.filter(F.col("reason").isNull())
            .select(*keep, *_tick_columns(F.col("_v"))))


def split_ticks(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")
                ) -> tuple[DataFrame, DataFrame]:
    """Both sides of decoding from one parse: ``(ticks, rejects)``.

    Rejects hold the kept columns, ``reason`` and the original ``value`` bytes.
    """
    checked = _checked(messages.select("value", *keep))
    ticks = checked.filter(F.col("reason").isNull()).select(*keep, *_tick_columns(F.col("_v")))
    rejects = checked.filter(F.col("reason").isNotNull()).select(*keep, "reason", "value")
    return ticks, rejects


def tick_rejects(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Tick messages that cannot be decoded, with the first failing check as ``reason``."""
    return split_ticks(messages, keep)[1]


def without_retries(messages: DataFrame) -> DataFrame:
    """A tick topic without repeated messages: of ticks with equal topic, key and value, the first to arrive.

    A producer that misses an acknowledgement sends a message again under a new
    offset. Messages that are no ticks can't be told from true repeats and all stay.
    """
    checked = _checked(messages)
    own = F.when(F.col("reason").isNotNull(), F.struct("partition", "offset"))
    first = F.min(F.struct("timestamp", "partition", "offset", "timestampType"))
    return (checked.groupBy("topic", "key", "value", own.alias("_own")).agg(first.alias("_first"))
            .select("topic", "key", "value", "_first.*").select(*messages.columns))
