"""Read JSON-lines feeds against a declared schema, rejecting invalid lines with a reason.

By default, Spark's JSON reader turns a quoted number into null, ignores anything after the first
object on a line and reads an array as multiple records. Here a line is accepted only if it is
exactly one well-formed object whose declared numeric fields are absent, null or fit their types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    base64,
    col,
    concat,
    element_at,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    substr,
    substring_index,
    transform,
    translate,
    unbase64,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from playstar.functions.rows import any_of
from playstar.schemas import Feed

NOT_JSON_OBJECT = "not_json_object"
BAD_NUMBER = "bad_number"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_DECIMAL = r"-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?|-0(?!\d)"
_ARCHIVED_AS = "archived_as"
_MAX_NAME_BYTES = 180
_STRING_TAG = "s"
_TYPE_BY_FIRST_CHAR = {
    _STRING_TAG: "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read ``file_path`` and ``line`` from all files under ``input_dir``, as a batch or a stream.

    Lines written by :func:`write_lines` report their original file path.
    """
    path = col("_metadata.file_path")
    encoded_path = substring_index(
        substring_index(path, f"/{_ARCHIVED_AS}=f", -1), "/", 1
    )
    original_path = make_valid_utf8(
        unbase64(translate(encoded_path, "-_", "+/")).cast("string")
    )
    file_path = when(path.contains(f"/{_ARCHIVED_AS}=f"), original_path).otherwise(path)
    lines = reader.text(input_dir, recursiveFileLookup=True)
    return lines.select(file_path.alias("file_path"), col("value").alias("line"))


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write rows of ``file_path`` and ``line`` as JSON-lines files, without a shuffle.

    Each source file gets a partition directory, so multiple tasks can write a large file. The
    partition value holds the last 180 bytes of the source path, encoded as URL-safe base64.
    """
    path = col("file_path").cast("binary")
    suffix = path.substr(
        greatest(length(path) - _MAX_NAME_BYTES, lit(0)) + 1, length(path)
    )
    encoded_path = concat(lit("f"), translate(base64(suffix), "+/=\r\n", "-_"))
    writer = lines.select("line", encoded_path.alias(_ARCHIVED_AS)).write.partitionBy(
        _ARCHIVED_AS
    )
    writer.mode("append").text(output_dir)


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank line into a row, to be filtered by :func:`accepted` or :func:`rejected`.

    Each line is parsed once, directly into the declared types. A line is reparsed only to determine
    its rejection reason or to preserve the original formatting of an unquoted decimal.
    """
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in feed.fields.items()
    )
    schema = f"struct<{fields}, seal: string>"
    non_blank = lines.filter(col("line").rlike(r"(?U)\S")).select("file_path", "line")
    parsed = _with_column_computed_once(
        non_blank, "parsed", _parse_with_sentinel(col("line"), schema)
    )

    values = get("parsed.items", 0)
    has_overflow = any_of(_is_infinite(values[name]) for name in feed.of_type("double"))
    needs_reparse = any_of(
        _may_be_reformatted_number(values[name], name)
        for name in feed.of_type("string")
    )
    reparsed_values = get(
        _parse_with_sentinel(_quote_decimals(feed), schema)["items"], 0
    )
    validated = parsed.select(
        "file_path",
        "line",
        when(needs_reparse, reparsed_values).otherwise(values).alias("values"),
        when(
            ~_is_valid_parse(col("parsed")) | has_overflow, _rejection_reason(feed)
        ).alias("reason"),
    )
    return validated.selectExpr(
        *(f"values.{field} AS {column}" for field, column in feed.columns.items()),
        "CASE WHEN reason IS NOT NULL THEN struct(file_path, line) END AS origin",
        "reason",
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return parsed.filter(isnull("reason")).drop("origin", "reason")


def rejected(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rejected lines with their feed name, file path and rejection reason."""
    invalid_rows = parsed.filter(isnotnull("reason"))
    return invalid_rows.select(lit(feed.name).alias("feed"), "origin.*", "reason")


def profile_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count well-formed lines by top-level field and JSON type."""
    parsed = _with_column_computed_once(
        lines, "parsed", _parse_with_sentinel(_prefix_strings(), "map<string, string>")
    )
    valid_rows = parsed.filter(_is_valid_parse(col("parsed")))
    objects = valid_rows.select(get("parsed.items", 0).alias("fields"))
    # There are few distinct record shapes, so aggregate first to explode per shape, not per line.
    shape_counts = objects.groupBy(
        map_keys("fields").alias("names"),
        transform(map_values("fields"), lambda text: text.substr(1, 1)).alias(
            "initials"
        ),
    ).count()
    name = col("name")
    last_value_prefix = element_at(
        "initials", -array_position(reverse("names"), name).cast("int")
    )
    return (
        shape_counts.withColumn("name", explode(array_distinct("names")))
        .select(
            substr(name, lit(2)).alias("field"),
            last_value_prefix.alias("initial"),
            "count",
        )
        .groupBy(
            lit(feed.name).alias("feed"),
            "field",
            _json_type("initial").alias("json_type"),
        )
        .agg(F.sum("count").alias("line_count"))
        .withColumn("declared", col("field").isin(*feed.fields))
    )


def _parse_with_sentinel(text: Column, item_type: str) -> Column:
    """Parse ``text`` as the first item of an array that ends with a sentinel hashed from the line.

    The sentinel is parsed as the second item only if the text is exactly one JSON value.
    """
    wrapped = concat(
        lit('{"items":['), text, lit(',{"seal":"'), _sentinel(), lit('"}]}')
    )
    return from_json(wrapped, f"items array<{item_type}>, misfit string", _STRICT_JSON)


def _is_valid_parse(parsed: Column) -> Column:
    """Check that :func:`_parse_with_sentinel` found exactly one object, conforming to the schema."""
    has_sentinel = get(parsed["items"], 1)["seal"].eqNullSafe(_sentinel())
    return (
        has_sentinel & get(parsed["items"], 0).isNotNull() & parsed["misfit"].isNull()
    )


def _rejection_reason(feed: Feed) -> Column:
    """Return the line's rejection reason, if any, by reparsing its numeric fields as strings."""
    numeric_fields = {
        _STRING_TAG + name: data_type
        for name, data_type in feed.fields.items()
        if data_type != "string"
    }
    fields_ddl = ", ".join(f"{name}: string" for name in numeric_fields)

    def get_reason(parsed: Column) -> Column:
        raw_values = get(parsed["items"], 0)
        has_bad_number = any_of(
            _is_invalid_number(raw_values[name], data_type)
            for name, data_type in numeric_fields.items()
        )
        return when(~_is_valid_parse(parsed), NOT_JSON_OBJECT).when(
            has_bad_number, BAD_NUMBER
        )

    # Bind the parse result to a lambda variable so it is evaluated once rather than per field.
    reparsed = _parse_with_sentinel(
        _prefix_strings(), f"struct<{fields_ddl}, seal: string>"
    )
    return get(transform(array(reparsed), get_reason), 0)


def _sentinel() -> Column:
    return xxhash64("line").cast("string")


def _with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via ``explode`` so that predicate pushdown does not recompute it."""
    return df.withColumn(name, explode(array(value)))


def _may_be_reformatted_number(text: Column, name: str) -> Column:
    """Check if the parser may have reformatted a number: 12345678.0 as '1.2345678E7', -0 as '0'."""
    is_decimal = text.between("-", ":") & text.contains(".")
    looks_numeric = is_decimal | text.endswith('Infinity"') | (text == "0")
    return looks_numeric & col("line").rlike(
        rf'"{_field_name_pattern(name)}"\s*:\s*[-\d]'
    )


def _quote_decimals(feed: Feed) -> Column:
    """Quote any unquoted decimals in the line's string fields."""
    names = "|".join(map(_field_name_pattern, feed.of_type("string")))
    return regexp_replace("line", rf'("(?:{names})"\s*:\s*)({_JSON_DECIMAL})', '$1"$2"')


def _field_name_pattern(name: str) -> str:
    """Build a regex that matches a field name, allowing a Unicode escape for any character."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)


def _prefix_strings() -> Column:
    """Prefix every JSON string in the line with a tag, so "7" and 7 differ when read as strings."""
    return regexp_replace("line", _JSON_STRING, f'"{_STRING_TAG}$1"')


def _is_invalid_number(tagged_text: Column, data_type: str) -> Column:
    number = tagged_text.try_cast(data_type)
    return tagged_text.isNotNull() & (number.isNull() | _is_infinite(number))


def _is_infinite(number: Column) -> Column:
    return F.abs(number) == float("inf")


def _json_type(first_char_col: str) -> Column:
    json_type = when(isnull(first_char_col), "null")
    for char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(col(first_char_col) == char, type_name)
    return json_type.otherwise("number")
