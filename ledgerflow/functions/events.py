"""Column expressions that decode received JSON event lines.

A received line is one of three things:

* **blank** - empty or only white space; the consumer skips it;
* **valid** - one JSON object with a ``timestamp`` that is a JSON number, a
  ``type`` key, and, when ``type`` is exactly the string ``"purchase"``, an
  ``amount`` that is a JSON number;
* **bad** - anything else, with the first failing rule as its reason:
  ``not_json``, ``not_object``, ``bad_timestamp``, ``missing_type`` or
  ``bad_amount``.

Two streaming JSON passes do the work, both inside whole-stage code
generation with no Python in the path: ``json_object_keys`` tells whether
the line is an object and which top-level keys it has, and one typed
``from_json`` reads the four fields.  With partial results, a field of the
wrong JSON type (a ``timestamp`` given as a string) becomes NULL without
hiding the other fields, and other keys are skipped unread.  Only lines
that are not objects are parsed a third time, to tell broken JSON from
JSON that is not an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space as Python's ``str.isspace`` defines it: the Unicode
#: White_Space characters plus the four information separators U+001C-U+001F.
BLANK_LINE_PATTERN = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]*$"

#: Status values of a decoded line.
BLANK = "blank"
VALID = "valid"
#: Status of a control row (NULL line) that marks the end of a run's input.
END_OF_INPUT = "end_of_input"
REASONS = ["not_json", "not_object", "bad_timestamp", "missing_type", "bad_amount"]

#: Microseconds in a second, for epoch conversions.
MICROS = 1_000_000


def is_blank(line: Column) -> Column:
    """True when the line holds nothing but white space (or is empty)."""
    return line.rlike(BLANK_LINE_PATTERN)


#: The four fields the consumer reads, with the JSON types they must have.
_EVENT_FIELDS = "timestamp DOUBLE, type STRING, amount DOUBLE, event_id BIGINT"
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _wrapped(line: Column) -> Column:
    """The line as the first of two members of an object.

    A parser reads only the first value of a text; here whatever follows it spoils
    the second member.
    """
    return F.concat(F.lit('{"v":'), line, F.lit(',"end":1}'))


def _typed_fields(lines: DataFrame, line: Column) -> Column:
    """``v``, the four fields as a struct, and ``end``, which is NULL if the line is not one JSON value.

    With JSON partial results (Spark's default) a field of the wrong JSON type
    becomes NULL alone.  A session that turned them off would null the whole record
    for one bad field, so then each field is read by its own ``from_json``.
    """
    partial = lines.sparkSession.conf.get("spark.sql.json.enablePartialResults", "true")
    if str(partial).lower() != "false":
        return F.from_json(_wrapped(line), f"v STRUCT<{_EVENT_FIELDS.replace(' ', ': ').replace(',:', ',')}>, end INT", _JSON_OPTIONS)
    fields = [f.strip().split(" ") for f in _EVENT_FIELDS.split(",")]
    return F.struct(F.struct(*[F.from_json(line, f"{name} {kind}", _JSON_OPTIONS)[name].alias(name) for name, kind in fields]).alias("v"),
                    F.from_json(_wrapped(line), "end INT", _JSON_OPTIONS)["end"].alias("end"))


def with_decoded_event(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Append ``line_status`` and the decoded event fields to ``lines``.

    ``line_status`` is ``blank``, ``valid`` or the reason a line is unusable
    (``end_of_input`` for a control row whose line is NULL).
    The event fields are filled for valid lines (and NULL otherwise):

    * ``event_id`` - the integer value, NULL if absent or not an integer;
    * ``event_us`` - ``timestamp`` times 10^6 rounded half to even, as epoch
      microseconds;
    * ``amount`` - the number as a double, NULL if absent, null or not a number;
    * ``type`` - the string exactly as given (case, spaces and Unicode kept).
    """
    line = F.col(line_col)
    # The parse is emitted by a generator, so a later filter on line_status
    # refers to generated columns and stays above it: Catalyst cannot push it
    # down next to the scan, where it would parse every line a second time
    # (and before any spreading of a small scan over the cores).
    parsed = lines.select("*", F.inline(F.array(F.struct(
        F.json_object_keys(line).alias("_keys"), F.json_object_keys(_wrapped(line)).alias("_outer"),
        _typed_fields(lines, line).alias("_f")))))
    keys, fields = F.col("_keys"), F.col("_f.v")
    # A line such as 1,"x":2 would add members of its own.
    one_value = F.col("_f.end").isNotNull() & F.coalesce(F.size("_outer") == 2, F.lit(False))
    status = (F.when(line.isNull(), F.lit(END_OF_INPUT))
              .when(is_blank(line), F.lit(BLANK))
              .when(~one_value, F.lit("not_json"))
              .when(keys.isNull(), F.lit("not_object"))
              .when(fields["timestamp"].isNull(), F.lit("bad_timestamp"))
              .when(~F.array_contains(keys, "type"), F.lit("missing_type"))
              .when(is_purchase(fields["type"]) & fields["amount"].isNull(), F.lit("bad_amount"))
              .otherwise(F.lit(VALID)))
    staged = parsed.select("*", status.alias("line_status"))
    valid = F.col("line_status") == F.lit(VALID)
    return staged.select(
        *[F.col(c) for c in lines.columns],
        "line_status",
        F.when(valid, F.col("_f.v.event_id")).alias("event_id"),
        F.when(valid, F.rint(F.col("_f.v.timestamp") * F.lit(float(MICROS))).try_cast("bigint")).alias("event_us"),
        F.when(valid, F.col("_f.v.amount")).alias("amount"),
        F.when(valid, F.col("_f.v.type")).alias("type"),
    )


def valid_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the valid lines, with the decoded event columns appended."""
    return (with_decoded_event(lines, line_col)
            .where(F.col("line_status") == F.lit(VALID))
            .drop("line_status"))


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per run and event identity, at the identity's earliest arrival."""
    return (events.groupBy("run_id", "event_id", "event_us", "amount", "type")
            .agg(F.min("arrival_ts").alias("arrival_ts")))


def latency_ms(arrival: Column, event_us: Column) -> Column:
    """Milliseconds from the event's own stamp to its arrival; not clamped."""
    return (F.unix_micros(arrival) - event_us) / F.lit(1000.0)


def with_latency(events: DataFrame, arrival_col: str = "arrival_ts") -> DataFrame:
    """Append ``latency_ms`` to decoded events."""
    return events.withColumn("latency_ms", latency_ms(F.col(arrival_col), F.col("event_us")))


def is_purchase(type_col: Column) -> Column:
    """Case-sensitive, untrimmed equality with ``purchase``."""
    return type_col == F.lit("purchase")


def event_json(event_id: Column, event_us: Column, amount: Column, type_: Column) -> Column:
    """Encode an event as a one-line JSON object with keys event_id,
    timestamp (epoch seconds, six decimals), amount and type.

    NULL fields are written as ``null`` so that a NULL ``type`` still leaves
    the ``type`` key the stream consumer requires."""
    seconds = (event_us.cast("decimal(20,0)") / F.lit(MICROS)).cast("decimal(20,6)")
    return F.to_json(F.struct(event_id.alias("event_id"),
                              seconds.alias("timestamp"),
                              amount.alias("amount"),
                              type_.alias("type")),
                     {"ignoreNullFields": "false"})
