"""Component log lines to structured rows: time, level, message, component and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordering import with_running_max

# Level words recognised after the time, in any letter case.
LEVELS = ("TRACE", "DEBUG", "INFO", "NOTICE", "WARN", "WARNING", "ERR", "ERROR", "CRIT",
          "CRITICAL", "FATAL", "SEVERE")

# Components, named by the start of the log file's base name.
COMPONENTS = ("producer", "spark")

# ISO-8601 time, a space, a level word, a space, the message.
LINE_PATTERN = (r"(?s)^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(?:[.,](\d+))?)?"
                r"(Z|[+-]\d{2}:?\d{2})? (?i)(" + "|".join(LEVELS) + r") (.*)\z")


def component(path: str = "path") -> F.Column:
    """``producer`` or ``spark`` from the start of the file's base name, else null."""
    name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    out = None
    for c in COMPONENTS:
        out = (F.when(name.startswith(c), F.lit(c)) if out is None
               else out.when(name.startswith(c), F.lit(c)))
    return out


def structure_logs(lines: DataFrame, text: str = "value") -> DataFrame:
    """``path, line_no, type, timestamp, level, message, dt`` for every line.

    Lines that do not start with an ISO-8601 time and a level word keep the
    whole line as the message, with null time, level and day. A time without
    a zone is UTC; fractions are cut to microseconds.
    """
    line = F.col(text)
    matched = line.rlike(LINE_PATTERN)
    # One regex pass packs the seven groups into one string, split once.
    packed = F.regexp_replace(line, LINE_PATTERN, "$1\u0001$2\u0001$3\u0001$4\u0001$5\u0001$6\u0001$7")
    lines = lines.withColumn("_parts", F.when(matched, F.split(packed, "\u0001", 7)))

    def part(i: int) -> F.Column:
        return F.col("_parts")[i - 1]

    zone = part(5)
    zone = (F.when(zone == "", F.lit("Z"))
            .when(zone.rlike(r"^[+-]\d{4}$"), F.concat(zone.substr(1, 3), F.lit(":"), zone.substr(4, 2)))
            .otherwise(zone))
    seconds = F.when(part(3) == "", F.lit("00")).otherwise(part(3))
    fraction = F.when(part(4) == "", F.lit("")).otherwise(F.concat(F.lit("."), F.substring(part(4), 1, 6)))
    iso = F.concat(part(1), F.lit("T"), part(2), F.lit(":"), seconds, fraction, zone)
    stamp = F.when(matched, iso.try_cast("timestamp"))
    parsed = lines.withColumn("_ts", stamp)
    ok = F.col("_ts").isNotNull()
    return parsed.select(
        "path", "line_no", component().alias("type"), F.col("_ts").alias("timestamp"),
        F.when(ok, part(6)).alias("level"),
        F.when(ok, part(7)).otherwise(line).alias("message"),
        F.to_date("_ts").alias("dt"))


# Levels that mark an error, in any letter case.
ERROR_LEVELS = ("ERR", "ERROR", "CRIT", "CRITICAL", "FATAL", "SEVERE")

CAUSED_BY = "Caused by: "
DOTTED_NAME = r"^[A-Za-z0-9_$]+(\.[A-Za-z0-9_$]+)+:"
#: Lines of a file that windows look at together.
PART_LINES = 20_000


def is_error(level: str = "level") -> F.Column:
    return F.upper(level).isin(*ERROR_LEVELS)


def log_errors(structured: DataFrame) -> DataFrame:
    """Errors of structured log lines with their stack traces: ``trace`` (whole lines in order) and ``cause``.

    Indented lines, lines that start with ``Caused by:`` and lines that start
    with a dotted name and a colon belong to the timed line that they follow
    without a break. Such a line is an error, whatever its level. The cause is
    the last ``Caused by:`` text, or else the first line with a dotted name.
    Each line finds its head by a running maximum over parts of a file, so a
    long file is shared by many tasks; only one error's lines come together.
    """
    timed = F.col("timestamp").isNotNull()
    follows = ~timed & (F.col("message").rlike(r"^[\t ]") | F.col("message").startswith(CAUSED_BY) | F.col("message").rlike(DOTTED_NAME))
    lines = structured.select("path", "line_no", "type", "timestamp", "level", "message", F.when(~follows, F.col("line_no")).alias("_own"))
    headed = with_running_max(lines, "path", ["line_no"], "_own", F.floor(F.col("line_no") / PART_LINES), "_head")
    head, line = F.col("_own").isNotNull(), F.struct("line_no", "message")
    errors = (headed.groupBy("path", F.coalesce("_own", "_head").alias("head"))
              .agg(F.max(F.when(head, F.struct("type", "timestamp", "level", "message"))).alias("_line"),
                   F.transform(F.sort_array(F.collect_list(F.when(~head, line))), lambda t: t["message"]).alias("trace"))
              .select("path", F.col("head").alias("line_no"), "_line.*", "trace")
              .where(timed & ((F.size("trace") > 0) | is_error())))
    caused = F.try_element_at(F.filter("trace", lambda t: t.startswith(CAUSED_BY)), F.lit(-1))
    named = F.get(F.filter("trace", lambda t: t.rlike(DOTTED_NAME)), F.lit(0))
    return errors.withColumn("cause", F.coalesce(F.substring(caused, len(CAUSED_BY) + 1, 2**31 - 1), named))
