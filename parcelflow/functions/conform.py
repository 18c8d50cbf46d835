"""Conform JSON records to a table schema, with a reason for every rejected record.

A record is one JSON object given as text. Keys match column names ignoring
case; each present value must convert to its column type:

- text: kept as decoded, at most 50 characters (80 for product names);
- integers: a JSON number or numeric text, rounded half away from zero, within
  the column's range;
- dates ``yyyy-MM-dd`` and times ``yyyy-MM-dd HH:mm:ss`` that exist on the calendar.

JSON ``null`` and a missing key give NULL. The same rules serve the topic
ingest (strict: unknown keys reject, ``""`` is kept in text and fails other
types) and the history backfill (lenient: unknown keys are ignored, ``""``
becomes NULL first). Restoring a dump is strict but for ``""`` and takes text of any length. Everything is a built-in column expression, so a batch
or a micro-batch is conformed without leaving the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow import schemas

NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

INT_RANGE = {
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "bigint": (-(2 ** 63), 2 ** 63 - 1),
}


@dataclass(frozen=True)
class Rules:
    """How strictly records are conformed."""
    reject_unknown_keys: bool
    empty_as_null: bool
    limit_text: bool = True


STREAM_RULES = Rules(reject_unknown_keys=True, empty_as_null=False)
BACKFILL_RULES = Rules(reject_unknown_keys=False, empty_as_null=True)
QUARANTINE_RULES = Rules(reject_unknown_keys=False, empty_as_null=False)
RESTORE_RULES = Rules(reject_unknown_keys=True, empty_as_null=True, limit_text=False)


def typed(raw: Column, field: T.StructField) -> Column:
    """One raw text value in the type that its column's checks need; NULL where the text has another form."""
    kind = field.dataType.simpleString()
    if kind == "string":
        return raw
    if kind in INT_RANGE:
        return F.when(raw.rlike(NUMERIC_TEXT), raw.try_cast("decimal(38,0)"))  # rounds half away from zero
    if kind == "date":
        return F.when(raw.rlike(DATE_TEXT), raw.try_cast("date"))
    if kind == "timestamp_ntz":
        return F.when(raw.rlike(TIME_TEXT), raw.try_cast("timestamp_ntz"))
    raise ValueError(f"no conversion for {field.name}: {kind}")


def convert(raw: Column, value: Column, field: T.StructField) -> tuple[Column, Column]:
    """(converted value, ok flag) for a column, from the raw text and its :func:`typed` value; NULL raw is ok."""
    kind = field.dataType.simpleString()
    if kind == "string":
        limit = schemas.TEXT_LIMITS.get(field.name, schemas.TEXT_LIMIT)
        return value, raw.isNull() | (F.length(raw) <= limit)
    if kind in INT_RANGE:
        lo, hi = INT_RANGE[kind]
        fits = value.between(F.lit(lo).cast("decimal(38,0)"), F.lit(hi).cast("decimal(38,0)"))
        return F.when(fits, value).cast(kind), raw.isNull() | F.coalesce(fits, F.lit(False))
    return value, raw.isNull() | value.isNotNull()


def is_strict_json(text: Column) -> Column:
    """True for exactly one JSON value and nothing after it, by the JSON standard's quoting."""
    # Only the number of values counts: as booleans, objects become NULL and are not copied.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<boolean>")
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def unknown_keys(text: Column, schema: T.StructType) -> Column:
    """Sorted distinct keys of a JSON object that name no column, spelled as in the text."""
    names = [f.name.lower() for f in schema.fields]
    return F.array_sort(F.array_distinct(F.filter(F.json_object_keys(text), lambda k: ~F.lower(k).isin(names))))


def conform_json(df: DataFrame, text: str, schema: T.StructType, rules: Rules) -> DataFrame:
    """Add ``accepted``, ``reject_reason`` and one typed column per schema field.

    ``text`` names the column holding the record's JSON. Data columns are NULL
    for rejected records. The JSON is parsed once and every value is converted
    once: keys, the record map, the raw, typed and checked values and the verdict
    are staged as columns, so no later expression works them out again.
    """
    value = F.col(text)
    names = [f.name.lower() for f in schema.fields]
    out = df.withColumns({"_keys": F.json_object_keys(value), "_strict": is_strict_json(value)})
    out = out.withColumn("_lower", F.transform(F.col("_keys"), lambda k: F.lower(k)))
    lower_keys = F.col("_lower")
    record = F.from_json(value, "map<string,string>")
    read_keys = lower_keys
    if not rules.reject_unknown_keys:  # ignored keys may differ in case alone
        read_keys = F.filter(lower_keys, lambda k: k.isin(names))
        record = F.map_filter(record, lambda k, v: F.lower(k).isin(names))
    out = out.withColumns({
        "_duplicate": F.size(F.array_distinct(read_keys)) != F.size(read_keys),
        "_unknown": F.array_except(lower_keys, F.array(*[F.lit(n) for n in names])),
    })
    # Parse only objects without case-insensitive duplicate keys, so the map never
    # holds two entries for one column.
    out = out.withColumn("_read", F.when(F.col("_keys").isNotNull() & ~F.col("_duplicate"), record))
    out = out.withColumn("_rec", F.when(F.col("_keys") == lower_keys, F.col("_read")).otherwise(
        F.transform_keys("_read", lambda k, v: F.lower(k))))
    raws = {}
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(F.col("_rec"), F.lit(field.name.lower()))
        raws[f"_raw{i}"] = F.nullif(raw, F.lit("")) if rules.empty_as_null else raw
    out = out.withColumns(raws)
    out = out.withColumns({f"_typed{i}": typed(F.col(f"_raw{i}"), field) for i, field in enumerate(schema.fields)})
    staged = {}
    for i, field in enumerate(schema.fields):
        val, ok = convert(F.col(f"_raw{i}"), F.col(f"_typed{i}"), field)
        if isinstance(field.dataType, T.StringType) and not rules.limit_text:
            ok = F.lit(True)
        staged[f"_val{i}"], staged[f"_ok{i}"] = val, ok
    out = out.withColumns(staged)

    checks = [
        (value.isNull(), F.lit("null value")),
        (F.col("_duplicate"), F.lit("duplicate key")),
        (~F.col("_strict"), F.lit("not valid JSON")),
        (F.col("_keys").isNull(), F.lit("not a JSON object")),
    ]
    if rules.reject_unknown_keys:
        checks.append((F.size("_unknown") > 0,
                       F.concat(F.lit("unknown key: "), F.array_join("_unknown", ","))))
    checks += [(~F.col(f"_ok{i}"), F.lit(f"bad value for {field.name}"))
               for i, field in enumerate(schema.fields)]
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, why).otherwise(reason)
    ok = F.lit(True)
    for cond, _ in checks:
        ok = ok & ~F.coalesce(cond, F.lit(False))
    out, ok = out.withColumn("_fine", ok), F.col("_fine")
    judged = {"accepted": ok, "reject_reason": F.when(~ok, reason)}
    judged |= {field.name: F.when(ok, F.col(f"_val{i}")) for i, field in enumerate(schema.fields)}
    new = {name.lower() for name in judged}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    # A filter on the result is not moved below a generator: moved further down, it would
    # parse the text again for every column that it checks.
    return out.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in judged.items()]))))
