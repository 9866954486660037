"""Strict parsing of schemaless JSON.

Input must be exactly one complete JSON value. A field is extracted only if its JSON type matches the target SQL
type: "3" and 2.5 are not integers, 3 is not a string and 1e400 is not a double. For duplicate keys, the last wins.

Spark's parsers stop reading after the first value. To detect trailing content, the input is wrapped in an array
with its own checksum: finding the checksum at the expected index proves that the input was a single value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import configure

# Maps column names to (dotted path, SQL type). A path may end in an array index, as in `location[0]`.
Fields = Mapping[str, tuple[str, str]]

# For each SQL type, the predicate that a variant's type must satisfy before it is cast.
_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "NOT IN ('STRING', 'BOOLEAN')",
}

_FINITE_OR_NULL_SQL = "if(abs({0}) < double('inf'), {0}, NULL) AS {0}"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"

# Matches JSON text between structural braces: a string literal, or a run without quotes or braces.
_NON_BRACE_PATTERN = r'[^"{}]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# The regex matches only a fixed nesting depth. The outer braces of deeper objects become separate fragments.
_MAX_REGEX_DEPTH = 12
_FRAGMENT_PATTERN = (
    "|".join([rf"\{{(?:{_NON_BRACE_PATTERN}"] * _MAX_REGEX_DEPTH)
    + r")*+\}" * _MAX_REGEX_DEPTH
    + rf"|{_NON_BRACE_PATTERN}|[{{}}]"
)


def with_json_fields(df: DataFrame, json_col: str, fields: Fields) -> DataFrame:
    """Add a column per field of the JSON in `json_col`. Missing fields and type mismatches become null.

    Each row is first parsed with a typed schema, which is several times faster than parsing a variant. That
    parser is unreliable after a type mismatch, so any row it flags as corrupt falls back to variant parsing.
    """
    configure(df.sparkSession)
    schema = f"items array<{_struct_type([*fields.values(), ('checksum', 'bigint')])}>, fault string"
    sentinel = f"""concat('{{"checksum":', xxhash64({json_col}), '}}')"""
    parsed = f"""from_json(concat('{{"items":[', {sentinel}, ',', {json_col}, ',', {sentinel}, ']}}'), '{schema}', {_STRICT_JSON_OPTIONS})"""
    checksum_ok = " AND ".join(
        f"get(parsed.items, {index}).checksum <=> xxhash64({json_col})"
        for index in (0, 2)
    )
    variant_fields = ", ".join(
        f"{_variant_field('document', *field)} AS {name}"
        for name, field in fields.items()
    )
    fallback = f"transform({_parse_variant_sql(json_col)}, document -> struct({variant_fields}))[0]"
    parse_results = f"get(parsed.items, 1) AS typed, if(parsed.fault IS NULL AND {checksum_ok}, NULL, {fallback}) AS reread"
    field_exprs = [
        f"if(reread IS NULL, {_struct_field('typed', *field)}, reread.{name}) AS {name}"
        for name, field in fields.items()
    ]
    finite_exprs = [
        _FINITE_OR_NULL_SQL.format(name) if sql_type == "double" else name
        for name, (_, sql_type) in fields.items()
    ]
    # Filters are not pushed below a generator, so each row is parsed once however many fields are filtered on.
    parsed_df = df.selectExpr(
        "*", f"inline(transform(array({parsed}), parsed -> struct({parse_results})))"
    )
    return parsed_df.selectExpr(*df.columns, *field_exprs).selectExpr(
        *df.columns, *finite_exprs
    )


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into the variant column `document`, which is null for invalid JSON."""
    configure(df.sparkSession)
    return df.selectExpr("*", f"explode({_parse_variant_sql(json_col)}) AS document")


def document_field(path: str, sql_type: str) -> Column:
    """Extract a typed field from `document`."""
    return F.expr(_variant_field("document", path, sql_type))


def element_fields(path: str, sql_type: str, array_path: str = "$") -> Column:
    """Extract a field from each element at `array_path` in `document`, in order; null if that is not an array."""
    elements = f"try_variant_get(document, '{array_path}', 'array<variant>')"
    return F.expr(
        f"transform({elements}, element -> {_variant_field('element', path, sql_type)})"
    )


def extract_raw_objects(json_col: str) -> Column:
    """Extract the exact source text of each object in a valid JSON array of objects.

    Spark's JSON functions would reserialize the objects, rounding every decimal to a double.
    """

    def to_objects(fragments: Column) -> Column:
        objects = F.filter(fragments, lambda fragment: fragment.startswith("{"))
        return F.when(
            F.array_contains(fragments, "{"), _assemble_objects(fragments)
        ).otherwise(objects)

    return F.transform(
        F.array(F.regexp_extract_all(json_col, F.lit(_FRAGMENT_PATTERN), 0)), to_objects
    )[0]


def _assemble_objects(fragments: Column) -> Column:
    """Reassemble top-level objects from their fragments by tracking brace depth."""

    def scan_fragment(state: Column, fragment: Column) -> Column:
        position = state.at + 1
        depth = state.depth + F.when(fragment == "{", 1).when(
            fragment == "}", -1
        ).otherwise(0)
        start = F.when(state.depth == 0, position).otherwise(state.first)
        with_span = F.array_append(state.spans, F.array(start, position - start + 1))
        spans = F.when((depth == 0) & fragment.endswith("}"), with_span).otherwise(
            state.spans
        )
        return F.struct(
            position.alias("at"),
            depth.alias("depth"),
            start.alias("first"),
            spans.alias("spans"),
        )

    initial_state = F.expr(
        "struct(0 AS at, 0 AS depth, 0 AS first, cast(array() AS array<array<int>>) AS spans)"
    )
    spans = F.aggregate(fragments, initial_state, scan_fragment).spans
    return F.transform(
        spans, lambda span: F.array_join(F.slice(fragments, span[0], span[1]), "")
    )


def _parse_variant_sql(json_col: str) -> str:
    """Build SQL that parses `json_col` into a variant wrapped in a single-element array."""
    wrapped = f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    checksum_ok = f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({json_col})"
    return f"transform(array({wrapped}), sealed -> CASE WHEN {checksum_ok} THEN variant_get(sealed, '$[0]') END)"


def _variant_field(variant: str, path: str, sql_type: str) -> str:
    type_matches = f"schema_of_variant(variant_get({variant}, '$.{path}')) {_TYPE_PREDICATES[sql_type]}"
    return f"CASE WHEN {type_matches} THEN try_variant_get({variant}, '$.{path}', '{sql_type}') END"


def _struct_type(fields: list[tuple[str, str]]) -> str:
    """Build the nested schema for the paths. Strings are read as variants, since `string` accepts any JSON value."""
    types, nested = {}, {}
    for path, sql_type in fields:
        key, _, rest = path.partition(".")
        if rest:
            nested.setdefault(key, []).append((rest, sql_type))
        else:
            key, indexed, _ = key.partition("[")
            leaf_type = "variant" if sql_type == "string" else sql_type
            types[key] = f"array<{leaf_type}>" if indexed else leaf_type
    types |= {key: _struct_type(subfields) for key, subfields in nested.items()}
    return "struct<{}>".format(
        ", ".join(f"`{key}`: {field_type}" for key, field_type in types.items())
    )


def _struct_field(struct: str, path: str, sql_type: str) -> str:
    keys, indexed, index = path.removesuffix("]").partition("[")
    value = f"get({struct}.{keys}, {index})" if indexed else f"{struct}.{keys}"
    return (
        f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"
        if sql_type == "string"
        else value
    )
