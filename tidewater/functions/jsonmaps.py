"""JSON objects as string maps.

`from_json(text, "map<string,string>")` keeps every member in order, repeated names included;
string members give their content and other members their compact JSON text, with numbers as written. It gives NULL
for text that is not a JSON object.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Standard JSON only: Spark's reader would otherwise also accept single-quoted strings and NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A number that `from_json` would write in another way, and any JSON string or number.
_REWRITTEN = r"[:\[,\s]-?(?:[0-9]++[.eE]|(?<=-)0)"
_TOKEN = r'''"((?:[^"\\]++|\\.)*+)"|(?<![\w.+-])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![\w.+-]|\s*+:)'''
# Begins a number that is passed through the parser as a string.
_MARK = "\ue000"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parsed(text: Column, schema: T.DataType) -> Column:
    """The only value of `text`, which must be an object and end where the text ends.

    Alone, `from_json` ignores whatever follows the first value. So the text is put into an array, and
    has to be its one element. Where it might close that array itself, it must also count twice when
    it is there twice."""
    array = lambda *parts: F.from_json(F.concat(F.lit("["), *parts, F.lit("]")), T.ArrayType(schema), STRICT_JSON)
    closes = text.rlike(r"\}\s*\]") & ~F.size(array(text, F.lit(","), text)).eqNullSafe(2)
    return _once(array(text), lambda values: F.when((F.size(values) == 1) & ~closes, values[0]))


def _unmarked(value: Column, schema: T.DataType) -> Column:
    """Numbers without their marks, also within the JSON text of lists and objects."""
    if isinstance(schema, T.MapType):
        return F.transform_values(value, lambda _, inner: _unmarked(inner, schema.valueType))
    if isinstance(schema, T.StructType):
        fields = [_unmarked(value[f.name], f.dataType).alias(f.name) for f in schema]
        return F.when(value.isNotNull(), F.struct(*fields))
    inner = F.when(value.contains(_MARK), F.regexp_replace(value, f'"{_MARK}([^"]*+)"', "$1")).otherwise(value)
    return F.when(value.startswith(_MARK), F.substr(value, F.lit(2))).otherwise(inner)


def parse_json(text: Column, schema: str) -> Column:
    """`from_json` with standard JSON syntax for texts that hold one object and nothing else.

    In strings, numbers stay as they are written, such as 1.50 or 1e2."""
    data_type = T.DataType.fromDDL(schema)
    # Strings stay strings, and numbers become strings with a mark.
    marked = F.regexp_replace(F.regexp_replace(text, _TOKEN, f'"$1{_MARK}$2"'), f'{_MARK}"', '"')
    exact = _once(marked, lambda text: _once(_parsed(text, data_type), lambda value: _unmarked(value, data_type)))
    return F.when(text.rlike(_REWRITTEN) & ~text.contains(_MARK), exact).otherwise(_parsed(text, data_type))


def has_type(text: Column, member: str, data_type: str) -> Column:
    """Whether a member of a JSON object can be read as the given type."""
    return _parsed(text, T.DataType.fromDDL(f"{member} {data_type}"))[member].isNotNull()


def json_object_map(text: Column, value_type: str = "string") -> Column:
    """Parse a JSON object into `map<string, value_type>`; NULL when it is not an object. As strings,
    null members are the text `null`."""
    members = parse_json(text, f"map<string,{value_type}>")
    return F.transform_values(members, lambda _, v: F.coalesce(v, F.lit("null"))) if value_type == "string" else members


def last_wins(m: Column) -> Column:
    """Keep only the last member of each repeated name, in member order."""
    names = F.map_keys(m)

    def is_last(entry: Column, index: Column) -> Column:
        return index == F.size(names) - F.array_position(F.reverse(names), entry["key"])

    kept = F.filter(F.map_entries(m), is_last)
    return F.when(m.isNotNull(), F.map_from_entries(kept))
