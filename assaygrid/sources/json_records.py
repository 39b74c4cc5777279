"""Parse and serialize published records: flat JSON objects in a JSON array or as JSON Lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    to_json,
    transform,
    transform_keys,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

from assaygrid.catalog import Field
from assaygrid.functions.numbers import finite_or_null
from assaygrid.reporting import raise_if_any_invalid
from assaygrid.sources.files import read_files
from assaygrid.sources.tables import read_table
from assaygrid.workspace import checkpoint_with_size, spread

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_COLLISION_PREFIX = "source:"
_NON_BLANK_PATTERN = r"(?U)\S"
# Spark coerces any JSON value to a string, so parse strings as variants to check the actual type.
_PARSE_TYPES = {"string": VariantType(), "bigint": LongType(), "double": DoubleType()}


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing published files. Each DataFrame keeps all input columns but ``body``.

    ``size`` is an upper bound on the size of each DataFrame, in bytes.
    """

    readable: DataFrame
    unreadable: DataFrame
    records: DataFrame
    size: int


def read_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``published_files`` table, repartitioned for parallel parsing."""
    return spread(read_table(spark, folder, "published_files"), "export_id")


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.json`` and Spark text part files under a folder. Invalid UTF-8 gives a null body."""
    return read_files(spark, folder, "*.json", "part-*.txt").select(
        xxhash64("path").alias("export_id"),
        col("path").alias("file_path"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def parse_files(
    files_df: DataFrame, fields: Sequence[Field], strict: bool = False
) -> ParsedFiles:
    """Parse each file's ``body`` against the declared fields, checkpointing to avoid reparsing.

    Parsing is all-or-nothing per file; in strict mode an unreadable file fails the job. Each
    record gets a zero-based ``record_no`` and its file's ``record_count``. Missing and mistyped
    fields are null, and unknown fields are ignored.
    """
    passthrough_cols = files_df.drop("body").columns
    parsed_df, size_bytes = checkpoint_with_size(
        files_df.select(
            *passthrough_cols, _records(col("body"), fields).alias("_records")
        )
        .withColumn("record_count", array_size("_records").cast("long"))
        .select(
            *passthrough_cols,
            "record_count",
            posexplode_outer("_records").alias("record_no", "_row"),
        )
        .select(
            *passthrough_cols,
            "record_count",
            col("record_no").cast("long"),
            *(
                _cast_parsed_value(col("_row")[f.name], f.type).alias(f.column)
                for f in fields
            ),
        )
    )
    unreadable_df = parsed_df.filter(isnull("record_count")).select(*passthrough_cols)
    if strict:
        placeholder = (
            "{file_path}" if "file_path" in passthrough_cols else "{export_id}"
        )
        raise_if_any_invalid(
            unreadable_df, f"Published file {placeholder} is unreadable"
        )
    readable_df = parsed_df.filter((col("record_count") == 0) | (col("record_no") == 0))
    records_df = parsed_df.filter(isnotnull("record_no"))
    return ParsedFiles(
        readable_df.select(*passthrough_cols, "record_count"),
        unreadable_df,
        records_df,
        size_bytes,
    )


def build_published_columns(
    fields: Sequence[Field], precision: int = 2
) -> list[Column]:
    """Return columns aliased to their published names, ready for serialization.

    Doubles are rounded to ``precision`` decimals (half away from zero); non-finite values are null.
    """

    def format_field(field: Field) -> Column:
        column = col(field.column)
        return (
            F.round(finite_or_null(column), precision)
            if field.type == "double"
            else column
        )

    return [format_field(field).alias(field.name) for field in fields]


def to_json_record(
    leading_fields: Sequence[Field], trailing_fields: Sequence[Field]
) -> Column:
    """Serialize a row to JSON, with ``extras`` as strings between the leading and trailing fields.

    An extra key that collides with a declared field name is prefixed with ``source:``. Keys that
    already look like an escaped name are prefixed again, so all keys in a record stay unique.
    """
    declared_names = [field.name for field in (*leading_fields, *trailing_fields)]

    def escape_key(key: Column, _: Column) -> Column:
        has_collision = regexp_replace(key, f"^(?:{_COLLISION_PREFIX})++", "").isin(
            declared_names
        )
        return when(has_collision, concat(lit(_COLLISION_PREFIX), key)).otherwise(key)

    def to_json_members(record: Column) -> Column:
        return btrim(to_json(record, {"ignoreNullFields": "false"}), lit("{}"))

    extras_json = to_json_members(
        transform_keys(map_from_entries("extras"), escape_key)
    )
    leading_json, trailing_json = (
        to_json_members(struct(*build_published_columns(fields)))
        for fields in (leading_fields, trailing_fields)
    )
    members_json = concat_ws(
        ",", leading_json, when(F.size("extras") > 0, extras_json), trailing_json
    )
    return concat(lit("{"), members_json, lit("}"))


def is_one_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object."""
    return _count_objects(_wrap_in_brackets(text)).eqNullSafe(1)


def _records(body: Column, fields: Sequence[Field]) -> Column:
    """Parse a JSON array or JSON Lines body into an array of records, or null if malformed."""
    lines = F.filter(split(body, "\n"), lambda line: line.rlike(_NON_BLANK_PATTERN))
    is_json_lines = body.rlike(_NON_BLANK_PATTERN) & forall(lines, is_one_object)
    json_array = when(
        body.rlike(r"\A\s*+\["), when(_count_objects(body) >= 0, body)
    ).when(is_json_lines, _wrap_in_brackets(array_join(lines, ",")))
    record_schema = StructType(
        [StructField(f.name, _PARSE_TYPES[f.type]) for f in fields]
    )
    return from_json(json_array, ArrayType(record_schema), _STRICT_JSON_OPTIONS)


def _count_objects(text: Column) -> Column:
    """Return the array length if ``text`` is exactly one JSON array of objects, otherwise null.

    Spark tolerates syntax errors in the fields it reads, so this pass reads no data fields. It
    also ignores anything after the first JSON value. To detect trailing content, the text's hash
    is appended as a sentinel, which parses as the second element only if nothing comes between.
    """
    sentinel = xxhash64(text)
    wrapped_text = _wrap_in_brackets(
        concat(text, lit(',[{"_seal":'), sentinel.cast("string"), lit("}]"))
    )
    parsed = from_json(
        wrapped_text, "array<array<struct<_seal: bigint>>>", _STRICT_JSON_OPTIONS
    )

    def count_if_valid(arrays: Column) -> Column:
        objects = get(arrays, 0)
        parsed_sentinel = get(get(arrays, 1), 0)["_seal"]
        return when(
            (parsed_sentinel == sentinel) & forall(objects, isnotnull),
            array_size(objects),
        )

    # Bind the parsed value to a lambda argument so it is evaluated once, not once per reference.
    return transform(array(parsed), count_if_valid)[0]


def _wrap_in_brackets(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))


def _cast_parsed_value(value: Column, ddl_type: str) -> Column:
    if ddl_type != "string":
        return value
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
