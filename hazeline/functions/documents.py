"""JSON parsing with strict syntax validation and lenient type handling.

A document is described by a `JsonSchema`: a dict is an object, a one-item list an array, and a string a SQL type.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr

JsonSchema = dict | list | str

_FROM_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"""

# Randomly generated so that input documents cannot forge it.
_SENTINEL = f"s{uuid.uuid4().hex[:16]}"


def to_sql_type(schema: JsonSchema, items_as_text: bool = False) -> str:
    """Convert a schema to a Spark SQL type. With `items_as_text`, array items stay unparsed strings."""
    if isinstance(schema, dict):
        fields = (
            f"`{name}`: {to_sql_type(field, items_as_text)}"
            for name, field in schema.items()
        )
        return f"struct<{', '.join(fields)}>"
    if isinstance(schema, list):
        return f"array<{'string' if items_as_text else to_sql_type(schema[0])}>"
    return schema


def narrow(schema: JsonSchema, paths: Iterable[str]) -> JsonSchema:
    """Prune a schema to the fields on the dotted `paths`. Skipping a field is cheaper than parsing it."""
    if isinstance(schema, list):
        return [narrow(schema[0], paths)]
    if isinstance(schema, str):
        return schema
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        field, _, subpath = path.partition(".")
        subpaths.setdefault(field, []).append(subpath)
    return {
        name: narrow(field, subpaths[name])
        for name, field in schema.items()
        if name in subpaths
    }


def _parse_with_sentinel(
    text: str, item_type: str, sentinel: str = f'"{_SENTINEL}"'
) -> str:
    """Build SQL that parses `text` as the first item of an array whose second item is `sentinel`.

    `from_json` ignores trailing content. With this wrapper, the sentinel is parsed as the second of two items only
    if the text contains exactly one complete value.
    """
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{sentinel}]}}')"""
    return f"from_json({wrapped}, '{_SENTINEL} array<{item_type}>, fault string', {_FROM_JSON_OPTIONS})"


def _is_json_sql(text: str) -> str:
    return f"(slice({_parse_with_sentinel(text, 'string')}.{_SENTINEL}, 2, 2) <=> array('{_SENTINEL}'))"


def is_json(text: str) -> Column:
    """Check whether `text` is exactly one complete JSON value; false for null."""
    return expr(_is_json_sql(text))


def _parse_array_items(value: str, masked: str, schema: JsonSchema) -> str:
    """Build SQL that individually parses the array items left as strings in `value`.

    An unparsed object is indistinguishable from a string containing its JSON. The `masked` copy, where strings are
    replaced by 0, tells them apart.
    """
    if to_sql_type(schema) == to_sql_type(schema, items_as_text=True):
        return value
    if isinstance(schema, list):
        item = f"from_json(IF(trim(kind) = '0', NULL, item), '{to_sql_type(schema[0])}', {_FROM_JSON_OPTIONS})"
        return f"zip_with({value}, {masked}, (item, kind) -> {item})"
    fields = (
        f"'{name}', "
        + _parse_array_items(f"{value}.`{name}`", f"{masked}.`{name}`", field)
        for name, field in schema.items()
    )
    return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"


def _parse_tolerant(text: str, schema: JsonSchema) -> str:
    partially_parsed, masked = (
        f"""from_json('{{"doc":' || {json_sql} || '}}', 'doc {to_sql_type(schema, items_as_text=True)}', {_FROM_JSON_OPTIONS}).doc"""
        for json_sql in (text, _mask_values_sql(text))
    )
    parsed = f"zip_with(array({partially_parsed}), array({masked}), (doc, blank) -> {_parse_array_items('doc', 'blank', schema)})[0]"
    return f"IF({_is_json_sql(text)}, {parsed}, NULL)"


def parse_json_document(text: str, schema: JsonSchema) -> Column:
    """Parse `text` using `schema`; null unless it is one complete JSON value of the expected top-level type.

    Missing or mistyped fields become null without affecting their siblings. An object with no errors is parsed in one
    pass. Spark's parser loses its position after a mistyped array item, so all other documents are parsed item by item.

    The result is a generator of exactly one row. Catalyst does not push filters through a generator, which
    prevents it from repeating the parse for every predicate on the result.
    """
    if not isinstance(schema, dict):
        return expr(f"explode(array({_parse_tolerant(text, schema)}))")
    attempt = _parse_with_sentinel(
        text, to_sql_type(schema | {_SENTINEL: "boolean"}), f'{{"{_SENTINEL}":true}}'
    )
    items = f"attempt.{_SENTINEL}"
    fields = ", ".join(f"'{name}', get({items}, 0).`{name}`" for name in schema)
    return expr(
        f"""explode(transform(array({attempt}), attempt -> CASE
        WHEN attempt.fault IS NOT NULL THEN {_parse_tolerant(text, schema)}
        WHEN get({items}, 1).{_SENTINEL} AND get({items}, 0) IS NOT NULL THEN named_struct({fields}) END))"""
    )


def _mask_values_sql(text: str) -> str:
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    names_and_punctuation = rf'(?:[^-"\d]++|{string_pattern}\s*+:)*+'
    return rf"regexp_replace({text}, r'\G({names_and_punctuation})(?:{string_pattern}|[-+.\deE]++)', '$1 0')"


def mask_values(text: str) -> Column:
    """Replace every string or number value in valid JSON with 0, preserving field names and nesting."""
    return expr(_mask_values_sql(text))


def _undeclared_paths_sql(text: str, schema: dict | list, prefix: str) -> str:
    if isinstance(schema, list):
        items = f"coalesce(from_json({text}, 'array<string>'), array())"
        return f"flatten(transform({items}, item -> {_undeclared_paths_sql('item', schema[0], prefix)}))"
    declared = ", ".join(f"'{name}'" for name in schema)
    path_exprs = [
        f"transform(array_except(map_keys(members), array({declared})), name -> '{prefix}' || name)"
    ]
    for name, field in schema.items():
        if not isinstance(field, str):
            path_exprs.append(
                _undeclared_paths_sql(f"members['{name}']", field, f"{prefix}{name}.")
            )
    object_or_empty = f"array_compact(array(from_json({text}, 'map<string, string>')))"
    return f"flatten(transform({object_or_empty}, members -> concat({', '.join(path_exprs)})))"


def find_undeclared_paths(text: str, schema: JsonSchema) -> Column:
    """Return the distinct dotted field paths in `text` that are not declared in `schema`."""
    return array_distinct(expr(_undeclared_paths_sql(text, schema, "")))
