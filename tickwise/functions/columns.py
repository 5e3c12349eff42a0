"""Scalar and aggregate column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that count as JSON integers and as JSON numbers.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FRACTION_KINDS = ("DOUBLE", "FLOAT")

# The signal words of a three-way price comparison.
BULLISH, BEARISH, NEUTRAL = "BULLISH", "BEARISH", "NEUTRAL"

# Latest representable second (9999-12-31 23:59:59 UTC); later event times are unusable.
MAX_EPOCH_SECOND = 253402300799


# Decimal places of usual prices, which are summed as whole numbers; penny stocks have four or more.
PRICE_SCALE = 6


def strict_json(text: Column) -> Column:
    """The one JSON value of a text as a variant; null if the text is not valid JSON or has anything behind the value.

    The parser stops at the end of a value, so the text is parsed as the first
    of two elements: text behind the value would stand in the second one's way.
    The second is a hash of the text, which no text can bring along itself.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(pair, "$[1]", "bigint") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def json_kind(variant: Column, path: str) -> Column:
    """The variant type name of the field at ``path``: STRING, BIGINT, DECIMAL(3,1), VOID, ...

    Null when the field is missing or ``variant`` is not an object.
    """
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_integer_kind(kind: Column) -> Column:
    """True when a variant type name is an integer type (a JSON integer literal)."""
    return kind.isin(*INTEGER_KINDS)


def is_number_kind(kind: Column) -> Column:
    """True when a variant type name is any JSON number: integer, decimal or double."""
    return kind.isin(*INTEGER_KINDS, *FRACTION_KINDS) | kind.startswith("DECIMAL")


def usable_number(variant: Column, path: str) -> Column:
    """The field at ``path`` as an exact decimal when it is a JSON number or a numeric string.

    Null, booleans, arrays, objects and other strings give null. The decimal
    keeps the number as written, so later rounding is decimal rounding.
    """
    kind = json_kind(variant, path)
    as_number = F.try_variant_get(variant, path, "decimal(38,18)")
    as_text = F.try_variant_get(variant, path, "string").try_cast("decimal(38,18)")
    return (F.when(is_number_kind(kind), as_number)
            .when(kind == "STRING", as_text))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a decimal half-up to ``scale`` places and return a double (1.005 gives 1.01)."""
    return F.round(value, scale).cast("double")


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp floored to the whole second.

    Milliseconds are dropped (floor, also before 1970). Values outside the
    timestamp range give null instead of failing the job.
    """
    seconds = F.try_subtract(ms, F.pmod(ms, F.lit(1000))) / F.lit(1000)
    seconds = seconds.cast("bigint")
    return F.when(seconds.between(-MAX_EPOCH_SECOND, MAX_EPOCH_SECOND),
                  F.timestamp_seconds(seconds))


def price_units(price: Column, scale: int = PRICE_SCALE) -> Column:
    """A price as a whole number of ``10**-scale`` units; null if it isn't one, or a billion and more, whose sum could overflow."""
    factor = F.lit(float(10 ** scale))
    units = F.round(price * factor)
    return F.when((F.abs(price) < 1e9) & (units / factor == price), units).try_cast("bigint")


def price_sums(price: Column, scale: int = PRICE_SCALE) -> dict[str, Column]:
    """Aggregates from which :func:`exact_mean` gets a mean price; each can be summed again over parts of a group.

    Usual prices add up as whole numbers. Very small and large ones add up as
    decimals, and those that no decimal holds (from 1e17 on) as doubles.
    """
    whole = price_units(price, scale)
    near = F.abs(price) < 1e17
    return {"_units": F.try_sum(whole),
            "_decimals": F.try_sum(F.when(whole.isNull() & near, price).try_cast("decimal(38,18)")),
            "_doubles": F.sum(F.when(~near, price))}


def summed_again() -> dict[str, Column]:
    """Sums over the parts of a group, whose columns have the names that :func:`price_sums` gives."""
    return {name: F.try_sum(name) for name in ("_units", "_decimals", "_doubles")}


def exact_mean(sums: dict[str, Column], count: Column, scale: int = PRICE_SCALE) -> Column:
    """The mean price from the sums of :func:`price_sums` and a count, rounded once.

    Operands are exact, so the single division gives the double nearest the
    true mean: three ticks at 0.10 average to exactly 0.1, which a running
    double sum does not.
    """
    units, decimals, doubles = sums["_units"], sums["_decimals"], sums["_doubles"]
    exact = (F.coalesce(units, F.lit(0)) * F.lit(Decimal(10) ** -scale)).cast("decimal(24,6)") + decimals.cast("decimal(36,18)")
    return (F.when(doubles.isNotNull(), (F.coalesce(units / F.lit(float(10 ** scale)), F.lit(0.0)) + F.coalesce(decimals.cast("double"), F.lit(0.0)) + doubles) / count)
            .when(decimals.isNotNull(), (exact / count).cast("double"))
            .otherwise(units.cast("double") / (count.cast("double") * F.lit(float(10 ** scale)))))


def direction(value: Column, reference: Column) -> Column:
    """BULLISH above the reference, BEARISH below it, NEUTRAL when exactly equal."""
    return (F.when(value > reference, F.lit(BULLISH))
            .when(value < reference, F.lit(BEARISH))
            .otherwise(F.lit(NEUTRAL)))


# Microseconds per unit of a fixed interval such as "1 minute" or "30 seconds".
_UNIT_MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
                "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def interval_micros(size: str) -> int | None:
    """Microseconds of an interval written "<n> <unit>"; None for anything else."""
    parts = size.strip().lower().split()
    if len(parts) != 2 or not parts[0].isdigit():
        return None
    unit = parts[1].rstrip("s")
    return int(parts[0]) * _UNIT_MICROS[unit] if unit in _UNIT_MICROS else None
