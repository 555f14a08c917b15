"""Snapshot bodies to observation rows.

First read: infer the body schema once with Spark's JSON inference and save it
as one JSON document.  Later reads: load that document and parse with
``from_json`` only, which keeps types stable between runs and skips the
inference pass.  Fields missing from the saved schema are dropped; the
schema-evolution job widens it on purpose.

A slot may have several valid files (a repeated listing row, or a ``.json``
and a later ``.json.gz`` copy).  For those slots alone, one file is chosen with
a ``min_by`` aggregate, which combines map-side, so a heavily repeated file
never gathers all its copies in one task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from skytrace.functions import fields
from skytrace.session import stage_table

# Observation columns taken from each aircraft element, with their types:
# output name, JSON field name, Spark type.  ``altitude`` is derived from
# ``alt_baro`` and placed right after it.
ELEMENT_COLUMNS = [
    ("hex", "hex", "string"),
    ("type", "type", "string"),
    ("flight", "flight", "string"),
    ("r", "r", "string"),
    ("t", "t", "string"),
    ("category", "category", "string"),
    ("alt_baro", "alt_baro", "string"),
    ("alt_geom", "alt_geom", "bigint"),
    ("gs", "gs", "double"),
    ("track", "track", "double"),
    ("baro_rate", "baro_rate", "bigint"),
    ("squawk", "squawk", "string"),
    ("emergency", "emergency", "string"),
    ("lat", "lat", "double"),
    ("lon", "lon", "double"),
    ("nic", "nic", "bigint"),
    ("seen_pos", "seen_pos", "double"),
    ("seen", "seen", "double"),
    ("rssi", "rssi", "double"),
    ("messages", "messages", "bigint"),
    ("db_flags", "dbFlags", "bigint"),
    ("mlat", "mlat", "array<string>"),
    ("tisb", "tisb", "array<string>"),
]

SNAPSHOT_KEY = ["feed_id", "snapshot_ts"]


def observation_columns(extra: list[tuple[str, str, str]] | None = None) -> list[str]:
    """Column order of the observation table."""
    names = ["feed_id", "snapshot_ts", "day", "snapshot_now", "snapshot_messages"]
    for out, _, _ in ELEMENT_COLUMNS:
        names.append(out)
        if out == "alt_baro":
            names.append("altitude")
    names.extend(out for out, _, _ in (extra or []))
    return names


def observation_schema(extra: list[tuple[str, str, str]] | None = None) -> StructType:
    """Spark schema of the stored observation table (``day`` is its partition column)."""
    types = {"feed_id": "bigint", "snapshot_ts": "timestamp_ntz", "day": "date",
             "snapshot_now": "double", "snapshot_messages": "bigint", "altitude": "double"}
    types.update({out: dtype for out, _, dtype in ELEMENT_COLUMNS + list(extra or [])})
    ddl = ", ".join(f"`{name}` {types[name]}" for name in observation_columns(extra))
    return StructType.fromDDL(ddl)


# ---------------------------------------------------------------- schema

class SchemaError(ValueError):
    """The inferred body schema cannot describe snapshots."""


class NothingToInfer(SchemaError):
    """No valid snapshot body to infer a schema from."""


def one_line(text: Column) -> Column:
    """Pretty-printed JSON on one line (JSON strings hold no raw line breaks)."""
    return F.when(text.contains("\n") | text.contains("\r"), F.regexp_replace(text, r"[\r\n]+", " ")).otherwise(text)


def infer_schema(spark: SparkSession, valid: DataFrame, staging_dir: str) -> StructType:
    """Infer the merged body schema of valid snapshot files with Spark's JSON reader.

    The decoded bodies are staged as one-line JSON text under ``staging_dir``
    and read back with inference, a distributed pass that merges field types
    partition by partition.  Raises when nothing matches or when aircraft
    elements are not objects.
    """
    valid.select(one_line(F.col("text")).alias("value")).write.mode("overwrite").option("compression", "lz4").text(staging_dir)
    schema = spark.read.option("mode", "FAILFAST").json(staging_dir).schema
    if not schema.fields:
        raise NothingToInfer("no valid snapshot file to infer a schema from")
    check_schema(schema)
    return schema


def check_schema(schema: StructType) -> None:
    """Reject a schema whose aircraft array does not hold objects."""
    if "aircraft" in schema.fieldNames():
        dtype = schema["aircraft"].dataType
        if not (isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType)):
            raise SchemaError(
                f"aircraft elements are not objects: inferred {dtype.simpleString()}")


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Save the schema as one JSON document (a one-line text dataset at ``path``)."""
    (spark.range(1).select(F.lit(schema.json()).alias("value"))
     .write.mode("overwrite").text(path))


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Load a schema saved by :func:`save_schema`."""
    row = spark.read.text(path).first()
    if row is None:
        raise SchemaError(f"no schema document at {path}")
    schema = StructType.fromJson(json.loads(row[0]))
    check_schema(schema)
    return schema


def schema_exists(spark: SparkSession, path: str) -> bool:
    """Whether a schema document is stored at ``path``."""
    try:
        return spark.read.text(path).first() is not None
    except Exception as err:  # a missing path raises an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def type_name(dtype: DataType) -> str:
    """Short type name used when reporting a schema."""
    if isinstance(dtype, ArrayType):
        inner = dtype.elementType
        return "array<struct>" if isinstance(inner, StructType) else f"array<{type_name(inner)}>"
    if isinstance(dtype, StructType):
        return "struct"
    return dtype.simpleString()


def schema_fields(schema: StructType) -> list[tuple[str, str]]:
    """(field, data_type) per top-level field and per aircraft element field."""
    rows = [(f.name, type_name(f.dataType)) for f in schema.fields]
    if "aircraft" in schema.fieldNames():
        element = schema["aircraft"].dataType.elementType
        rows += [(f"aircraft.{f.name}", type_name(f.dataType)) for f in element.fields]
    return rows


def element_field_names(schema: StructType) -> list[str]:
    """Names of the aircraft element fields a schema keeps."""
    if "aircraft" not in schema.fieldNames():
        return []
    return list(schema["aircraft"].dataType.elementType.fieldNames())


def widen_schema(schema: StructType, additions: StructType) -> StructType:
    """Add aircraft element fields of ``additions`` that ``schema`` lacks."""
    element = schema["aircraft"].dataType.elementType
    have = set(element.fieldNames())
    extra = [f for f in additions["aircraft"].dataType.elementType.fields if f.name not in have]
    widened_element = StructType(list(element.fields) + extra)
    return StructType([
        f if f.name != "aircraft" else
        f.__class__(f.name, ArrayType(widened_element, f.dataType.containsNull), f.nullable)
        for f in schema.fields])


# ---------------------------------------------------------------- reading

def reading_schema(saved: StructType) -> StructType:
    """The saved schema's fields, each known one with the type of its observation column.

    The day that the schema was inferred from may hold only whole numbers
    where later days have fractions or text; their values must not be lost.
    """
    known = {source: dtype for _, source, dtype in ELEMENT_COLUMNS}
    top = {"now": "double", "messages": "bigint"}

    def typed(field: StructField, types: dict[str, str]) -> StructField:
        dtype = types.get(field.name)
        return StructField(field.name, StructType.fromDDL(f"x {dtype}")[0].dataType if dtype else field.dataType)

    found = []
    for field in saved.fields:
        if field.name == "aircraft":
            element = StructType([typed(f, known) for f in field.dataType.elementType.fields])
            found.append(StructField("aircraft", ArrayType(element)))
        else:
            found.append(typed(field, top))
    return StructType(found)


def parse_bodies(valid: DataFrame, schema: StructType, keep: list[str] | None = None
                 ) -> DataFrame:
    """Parse each valid file's text with the saved schema only (no inference).

    Keeps ``keep`` (default path, feed_id, snapshot_ts and landed_at) and adds
    ``snapshot_now``, ``snapshot_messages``, the ``aircraft`` array (null when
    absent), and ``misfit``: whether a value did not fit its column's type and
    is null.
    """
    keep = keep or ["path", "feed_id", "snapshot_ts", "landed_at"]
    names = set(schema.fieldNames())
    read = reading_schema(schema).add("_corrupt_record", "string")
    body = F.from_json("text", read, {"columnNameOfCorruptRecord": "_corrupt_record"})

    def top(name: str, dtype: str) -> Column:
        value = F.col(f"body.{name}") if name in names else F.lit(None)
        return value.cast(dtype).alias(f"snapshot_{name}")

    aircraft = F.col("body.aircraft") if "aircraft" in names else F.lit(None)
    return valid.select(*keep, body.alias("body")).select(
        *keep, top("now", "double"), top("messages", "bigint"), aircraft.alias("aircraft"),
        F.coalesce(F.col("body._corrupt_record").isNotNull(), F.lit(False)).alias("misfit"))


def element_keys(text_col: str = "text") -> Column:
    """Key names of each aircraft element of a JSON body, read as maps (no fixed schema)."""
    keyed = F.from_json(F.col(text_col), "aircraft array<map<string,string>>")
    return F.transform(keyed.getField("aircraft"), lambda m: F.array_distinct(F.map_keys(m)))


def staged_bodies(classified: DataFrame, schema: StructType, keys: bool = False) -> DataFrame:
    """Listing rows with their classification and, for valid files, the parsed body.

    ``n_aircraft`` is the array length, null when the key is absent.  With
    ``keys``, the key names of each element are added.  They take longer to
    read than all values, so only what reports on them asks for them.
    """
    keep = ["path", "feed_id", "file_name", "length", "landed_at", "snapshot_ts", "is_gzip", "text_bytes", "reason"]
    prepared = classified.withColumn("text", F.when(F.col("reason").isNull(), F.col("text")))
    if keys:
        prepared, keep = prepared.withColumn("keys", element_keys()), [*keep, "keys"]
    return parse_bodies(prepared, schema, keep=keep).withColumn(
        "n_aircraft", F.when(F.col("aircraft").isNotNull(), F.size("aircraft")))


def pick_snapshots(parsed: DataFrame) -> DataFrame:
    """One snapshot per feed and slot time: the valid file landed first (then smallest path)."""
    payload = [c for c in parsed.columns if c not in SNAPSHOT_KEY]
    return (parsed.groupBy(*SNAPSHOT_KEY)
            .agg(F.min_by(F.struct(*payload), F.struct("landed_at", "path")).alias("s"))
            .select(*SNAPSHOT_KEY, "s.*"))


def choose_snapshots(valid: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One valid file for each feed and slot time that ``stored`` does not hold.

    Slots with several files are found by their keys alone, and only their
    bodies are grouped.  Most slots have one file, whose body is not shuffled.
    """
    columns = [*SNAPSHOT_KEY, "path", "landed_at", "snapshot_now", "snapshot_messages", "n_aircraft", "aircraft"]
    slots = valid.groupBy(*SNAPSHOT_KEY).agg((F.count(F.lit(1)) > 1).alias("several"))
    if stored is None:
        slots = slots.withColumn("known", F.lit(False))
    else:
        held = stored.withColumn("held", F.lit(True))
        slots = (slots.join(held, _same_slot(slots, held), "left")
                 .select(*(slots[c] for c in SNAPSHOT_KEY), "several", F.coalesce("held", F.lit(False)).alias("known")))
    special = stage_table(slots.filter("several or known"), "special-slots")
    repeated = special.filter("not known")
    single = valid.join(special, _same_slot(valid, special), "left_anti").select(*columns)
    several = valid.join(repeated, _same_slot(valid, repeated), "left_semi").select(*columns)
    return single.unionByName(pick_snapshots(several))


def _same_slot(a: DataFrame, b: DataFrame) -> Column:
    """Equal feed and slot time; files of no known feed share the null feed."""
    return a["feed_id"].eqNullSafe(b["feed_id"]) & (a["snapshot_ts"] == b["snapshot_ts"])


def summaries(chosen: DataFrame) -> DataFrame:
    """The snapshot table: key, day, chosen path, body time and counter, array size."""
    return chosen.select(*SNAPSHOT_KEY, F.col("snapshot_ts").cast("date").alias("day"), "path", "landed_at",
                         "snapshot_now", "snapshot_messages", "n_aircraft")


def explode_aircraft(snapshots: DataFrame) -> DataFrame:
    """One row per aircraft element, with its 0-based position in the array.

    Absent or empty arrays give no rows; repeated elements all stay.
    """
    return snapshots.select(
        *[c for c in snapshots.columns if c != "aircraft"],
        F.posexplode("aircraft").alias("pos", "element"))


def _element_value(element: Column, names: set[str], source: str, dtype: str) -> Column:
    if source not in names:
        return F.lit(None).cast(dtype)
    value = element.getField(source)
    if dtype.startswith("array"):
        return value.cast(dtype)
    return value.try_cast(dtype) if dtype != "string" else value.cast("string")


def flatten_observations(exploded: DataFrame, schema: StructType,
                         extra: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Expose element fields as typed columns; add ``altitude`` and ``day``.

    ``extra`` lists further element fields (output name, JSON name, type) to
    keep beyond the standard observation columns.
    """
    names = set(element_field_names(schema))
    element = F.col("element")
    cols: dict[str, Column] = {
        "feed_id": F.col("feed_id"),
        "snapshot_ts": F.col("snapshot_ts"),
        "day": F.col("snapshot_ts").cast("date"),
        "snapshot_now": F.col("snapshot_now"),
        "snapshot_messages": F.col("snapshot_messages"),
    }
    for out, source, dtype in ELEMENT_COLUMNS + list(extra or []):
        cols[out] = _element_value(element, names, source, dtype)
    cols["altitude"] = fields.altitude(cols["alt_baro"])
    return exploded.select(*[cols[c].alias(c) for c in observation_columns(extra)])


def observations_from_snapshots(snapshots: DataFrame, schema: StructType,
                                extra: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Chosen snapshots to flat observation rows."""
    return flatten_observations(explode_aircraft(snapshots), schema, extra)
