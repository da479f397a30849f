"""The scoring-record contract, checked per record with JSON kept typed.

Payloads are parsed to Spark's VARIANT type, so a missing key, a JSON null, a
number and a numeral written as text stay distinguishable. Keys are matched
after the standard-name rule (strip, lower-case, runs of white space or
hyphens to '_'); unknown keys are ignored.

Every function here maps Columns to Columns, so the same rules run on a
column of payloads, inside ``transform`` over an array of records, in batch
and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import schema
from attrition.functions.numeric import DECIMAL_NUMERAL, INTEGER_NUMERAL
from attrition.functions.text import standard_key, strip_ws

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FIELD_ORDER = schema.SCORING_FIELDS


def parse_json(text: Column) -> Column:
    """Text to VARIANT; malformed or empty text gives null.

    The parser stops at the end of the first value and ignores what follows.
    So the text is parsed as the first of two elements, the second being its
    hash, and counts only if the hash is found in its place.
    """
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(sealed, "$[1]", "bigint") == seal, F.try_variant_get(sealed, "$[0]", "variant"))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


#: What a JSON object, and nothing else, can be read as.
OBJECT = "map<string,variant>"


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.try_variant_get(v, "$", OBJECT).isNotNull()


#: Each field as it is read from a record: a text as binary, which only a JSON string can be read as.
RECORD = "struct<{}>".format(
    ", ".join(f"{f}: {'binary' if f in schema.TEXT_FIELDS + ('customer_ref',) else 'variant'}" for f in FIELD_ORDER + ("customer_ref",))
)


def object_keys(v: Column) -> Column:
    """The keys of a JSON object as sent; null when not an object."""
    return F.map_keys(F.try_variant_get(v, "$", OBJECT))


def with_standard_keys(keys: Column, values: Column) -> Column:
    """A record of the known fields from its standard keys and their values, each field with the first of its values."""
    present = F.filter(F.array(*map(F.lit, FIELD_ORDER + ("customer_ref",))), lambda f: F.array_contains(keys, f))
    found = F.transform(present, lambda f: F.get(values, F.array_position(keys, f).cast("int") - 1))
    return F.to_variant_object(F.map_from_arrays(present, found))


def entries(obj: Column) -> Column:
    """A JSON object's (standard key, value) pairs, in key order; null when not an object."""
    as_map = F.try_variant_get(obj, "$", OBJECT)
    return F.transform(F.map_entries(as_map), lambda e: F.struct(standard_key(e["key"]).alias("k"), e["value"].alias("v")))


def lookups(pairs: Column, fields: tuple[str, ...] = FIELD_ORDER + ("customer_ref",)) -> Column:
    """Per field: whether the key is present and its value (the last one if repeated).

    The standard keys are put in one array, reversed so that the last
    occurrence comes first, and each field is found with the native
    ``array_position`` rather than a lambda scan per field.
    """
    rkeys = F.reverse(F.transform(pairs, lambda e: e["k"]))
    rpairs = F.reverse(pairs)
    parts = []
    for f in fields:
        idx = F.array_position(rkeys, F.lit(f)).cast("int")
        parts.append(
            F.struct((idx > 0).alias("present"), F.when(idx > 0, F.element_at(rpairs, F.greatest(idx, F.lit(1)))["v"]).alias("v")).alias(f)
        )
    return F.struct(*parts)


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def typed_integer(v: Column, t: Column) -> Column:
    """A JSON number with an integral value, or integer-numeral text; otherwise null."""
    as_double = F.try_variant_get(v, "$", "double")
    text = strip_ws(F.try_variant_get(v, "$", "string"))
    whole = F.try_variant_get(v, "$", "bigint")
    return (
        F.when(t.isin(*INTEGER_TYPES), whole)
        .when(_is_number(t) & (as_double == F.floor(as_double)), whole)
        .when((t == "STRING") & text.rlike(INTEGER_NUMERAL), text.try_cast("bigint"))
    )


def typed_number(v: Column, t: Column) -> Column:
    """A JSON number, or decimal-numeral text; otherwise null."""
    text = strip_ws(F.try_variant_get(v, "$", "string"))
    return F.when(_is_number(t), F.try_variant_get(v, "$", "double")).when(
        (t == "STRING") & text.rlike(DECIMAL_NUMERAL), text.try_cast("double")
    )


def typed_text(v: Column, t: Column | None = None) -> Column:
    """A JSON string, kept as sent; otherwise null."""
    return F.when((variant_type(v) if t is None else t) == "STRING", F.try_variant_get(v, "$", "string"))


def typed_value(field: str, v: Column, t: Column | None = None) -> Column:
    """The value of a field at its type, or null; ``t`` is its JSON type, if it is known already."""
    t = variant_type(v) if t is None else t
    if field in schema.INTEGER_FIELDS:
        return typed_integer(v, t)
    if field in schema.NUMBER_FIELDS:
        return typed_number(v, t)
    return typed_text(v, t)


def in_range(field: str, value: Column) -> Column:
    if field == "seniorcitizen":
        return value.isin(0, 1)
    if field in ("tenure", "monthlycharges", "totalcharges"):
        return value >= 0
    return F.lit(True)


def typed_record(found: Column) -> Column:
    """Struct of the 19 fields at their types; null where absent or mistyped."""
    return F.struct(*[typed_value(f, found[f]["v"]).alias(f) for f in FIELD_ORDER])


def field_violations(found: Column, typed: Column) -> Column:
    """Array of (field, type) for the fields that break the contract, in field order.

    At most one per field: 'missing', else 'wrong_type' (JSON null included),
    else 'out_of_range'.
    """
    items = []
    for f in FIELD_ORDER:
        present = found[f]["present"]
        value = typed[f]
        kind = (
            F.when(~present, F.lit("missing"))
            .when(value.isNull(), F.lit("wrong_type"))
            .when(~in_range(f, value), F.lit("out_of_range"))
        )
        items.append(F.when(kind.isNotNull(), F.struct(F.lit(f).alias("field"), kind.alias("type"))))
    return F.array_compact(F.array(*items))


def threshold_ok(t: Column) -> Column:
    """Null (the default) or a number in 0..1."""
    return t.isNull() | ((t >= 0) & (t <= 1) & ~F.isnan(t))


def _payload_violations(obj: Column, found: Column, typed: Column, threshold: Column | None) -> Column:
    fields = F.when(obj, field_violations(found, typed)).otherwise(
        F.array(F.struct(F.lit("payload").alias("field"), F.lit("bad_json").alias("type")))
    )
    if threshold is not None:
        bad_t = F.when(~threshold_ok(threshold), F.struct(F.lit("threshold").alias("field"), F.lit("out_of_range").alias("type")))
        fields = F.array_compact(F.concat(fields, F.array(bad_t)))
    return fields


def check_payload_column(df: DataFrame, payload: str, threshold: str | None = None) -> DataFrame:
    """Check a column of JSON text against the record contract.

    Adds flat columns: ``_valid`` (boolean), ``_violations`` (array of
    (field, type)), ``_ref`` (a customer_ref key, if any) and ``_t_<field>``
    for the 19 typed fields. A non-object gives one ('payload', 'bad_json')
    violation; a threshold outside 0..1 adds ('threshold', 'out_of_range').

    The work is staged over flat, named columns: each stage refers to the
    previous one by name, never repeating its expression.
    """
    numbers = [f for f in FIELD_ORDER if f not in schema.TEXT_FIELDS]
    staged = df.withColumn("_v", parse_json(F.col(payload))).withColumn("_raw", object_keys(F.col("_v")))
    # The record is read in one go: single values of type VARIANT would each carry a copy of all its keys.
    staged = staged.withColumn("_sent", F.try_variant_get("_v", "$", RECORD))
    # If every key sent gave a value, none is left that could be a field's in another spelling. Otherwise the
    # record is built anew; its last key comes first, as the last one of a field counts.
    values = sum((F.col("_sent")[f].isNotNull().cast("int") for f in FIELD_ORDER + ("customer_ref",)), F.lit(0))
    other = F.size("_raw") != values
    staged = staged.withColumns({
        "_keys": F.when(other, F.reverse(F.transform("_raw", standard_key))),
        "_values": F.when(other, F.reverse(F.map_values(F.try_variant_get("_v", "$", OBJECT)))),
    })
    renamed = F.try_variant_get(with_standard_keys(F.col("_keys"), F.col("_values")), "$", RECORD)
    staged = staged.withColumn("_record", F.when(F.col("_keys").isNull(), F.col("_sent")).otherwise(renamed))
    field = lambda f: F.col("_record")[f]
    staged = staged.withColumns(
        {f"_t_{f}": typed_value(f, field(f)) if f in numbers else field(f).cast("string") for f in FIELD_ORDER}
        | {"_ref": field("customer_ref").cast("string")}
    )
    items = []
    for f in FIELD_ORDER:
        value = F.col(f"_t_{f}")
        absent = field(f).isNull() & ~F.coalesce(F.array_contains("_keys", f), F.lit(False))
        kind = F.when(value.isNull(), F.when(absent, F.lit("missing")).otherwise(F.lit("wrong_type")))
        if f in numbers:
            kind = kind.when(~in_range(f, value), F.lit("out_of_range"))
        items.append(F.when(kind.isNotNull(), F.struct(F.lit(f).alias("field"), kind.alias("type"))))
    found = F.array_compact(F.array(*items))
    viol = F.when(F.col("_raw").isNotNull(), found).otherwise(
        F.array(F.struct(F.lit("payload").alias("field"), F.lit("bad_json").alias("type")))
    )
    if threshold is not None:
        bad_t = F.when(~threshold_ok(F.col(threshold)), F.struct(F.lit("threshold").alias("field"), F.lit("out_of_range").alias("type")))
        viol = F.array_compact(F.concat(viol, F.array(bad_t)))
    # Tying the result to the (non-deterministic) partition id makes this
    # projection a fence for the optimizer: filters written later (on _valid,
    # or the not-empty filter Spark infers for an explode of _violations) stay
    # above it instead of being pushed down, which would re-expand every stage
    # into one filter expression at the scan.
    viol = F.when(F.spark_partition_id() >= 0, viol)
    staged = staged.withColumn("_violations", viol)
    added = ["_violations", "_ref", *[f"_t_{f}" for f in FIELD_ORDER]]
    return staged.select(*df.columns, *added, (F.size("_violations") == 0).alias("_valid"))


def record_field(name: str) -> Column:
    """Accessor for a typed field after :func:`check_payload_column`."""
    return F.col(f"_t_{name}")


def check_records(records: Column) -> Column:
    """The same check for each element of an array of VARIANT records, in order.

    Chained ``transform`` calls play the part of the staged columns above.
    """
    # A step's expression is computed anew wherever a function inside refers to it, so keys and values get one of their own.
    maps = F.transform(records, lambda v: F.try_variant_get(v, "$", OBJECT))
    step1 = F.transform(
        maps,
        lambda m: F.struct(F.reverse(F.transform(F.map_keys(m), standard_key)).alias("keys"), F.reverse(F.map_values(m)).alias("values")),
    )
    fields = F.array(*map(F.lit, FIELD_ORDER))
    places = F.transform(
        step1,
        lambda x: F.struct(
            x["keys"].isNotNull().alias("obj"),
            F.transform(fields, lambda f: F.get(x["values"], F.nullif(F.array_position(x["keys"], f), F.lit(0)).cast("int") - 1)).alias("at"),
        ),
    )

    def field(x: Column, i: int) -> Column:
        v = F.get(x["at"], F.lit(i))
        return F.struct(v.isNotNull().alias("present"), v.alias("v"))

    step2 = F.transform(
        places, lambda x: F.struct(x["obj"].alias("obj"), F.struct(*[field(x, i).alias(f) for i, f in enumerate(FIELD_ORDER)]).alias("found"))
    )
    step3 = F.transform(
        step2, lambda x: F.struct(x["obj"].alias("obj"), x["found"].alias("found"), typed_record(x["found"]).alias("typed"))
    )
    step4 = F.transform(
        step3,
        lambda x: F.struct(
            _payload_violations(x["obj"], x["found"], x["typed"], None).alias("violations"), x["typed"].alias("record")
        ),
    )
    return F.transform(
        step4, lambda x: F.struct((F.size(x["violations"]) == 0).alias("valid"), x["violations"].alias("violations"), x["record"].alias("record"))
    )
