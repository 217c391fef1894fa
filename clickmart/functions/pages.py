"""Product objects embedded in crawled pages.

A product page carries `var react_data = {...};`. The object is cut out with a
regular expression, parsed as strict JSON, and only when that fails, repaired
as a loose script object: bare keys and single quotes are accepted by the
JSON reader's own options, while `undefined` and trailing commas are rewritten
token by token outside quoted text, so text inside strings is never altered.

Parsed objects are kept twice: as map<string, variant>, which records each
value's JSON type (for truthiness and number checks), and as map<string,
string>, which keeps each value's text as written. A key written twice keeps
its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_PATTERN = r"(?s)var\s+react_data\s*=\s*(\{.*?\});"

_STRICT = {"allowSingleQuotes": "false"}
_LOOSE = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true"}

# A double-quoted string, a single-quoted string, a run of unquoted text, or a
# stray quote; together they always cover the whole text. Possessive repeats keep
# long strings from exhausting the stack.
_TOKEN = r"""("(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|[^"']+|["'])"""


def extract_object(html: Column) -> Column:
    """The embedded object's text, or '' when the page holds none."""
    return F.regexp_extract(html, OBJECT_PATTERN, 1)


def repair_loose(obj: Column) -> Column:
    """Rewrites `undefined` to null and drops trailing commas, outside strings."""
    tokens = F.regexp_extract_all(obj, F.lit(_TOKEN), 1)
    fixed = F.transform(
        tokens,
        lambda t: F.when(t.startswith('"') | t.startswith("'"), t).otherwise(
            F.regexp_replace(
                F.regexp_replace(t, r"\bundefined\b", "null"), r",(\s*[}\]])", "$1"
            )
        ),
    )
    return F.array_join(fixed, "")


def parse_typed(text: Column, loose: bool) -> Column:
    return F.from_json(text, "map<string,variant>", _LOOSE if loose else _STRICT)


def parse_text(text: Column, loose: bool) -> Column:
    return F.from_json(text, "map<string,string>", _LOOSE if loose else _STRICT)


def json_kind(v: Column) -> Column:
    """JSON type of a variant value: null, boolean, number, string, array, object;
    SQL null when the value is absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def truthy(v: Column, k: Column) -> Column:
    """Whether a JSON value of kind k counts as true: absent, null, false, 0,
    '', [] and {} do not."""
    return (
        F.when(k.isNull() | (k == "null"), F.lit(False))
        .when(k == "boolean", v.cast("boolean"))
        .when(k == "string", v.cast("string") != "")
        .when(k == "number", v.cast("double") != 0)
        .when(k == "array", F.size(v.cast("array<variant>")) > 0)
        .when(k == "object", F.size(F.map_keys(v.cast("map<string,variant>"))) > 0)
        .otherwise(F.lit(False))
    )


def to_float(v: Column, k: Column) -> Column:
    """A value of kind k as a double, null when it is not a number: booleans
    are 1.0, numeric text is read as a number."""
    return (
        F.when(k == "number", v.cast("double"))
        .when(k == "boolean", F.when(v.cast("boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(k == "string", F.trim(v.cast("string")).try_cast("double"))
    )


def to_int(v: Column, k: Column) -> Column:
    """A value of kind k as a long, null when it is not an integer: numbers
    are truncated, text must be integer text, booleans are 1."""
    s = F.trim(v.cast("string"))
    return (
        F.when(k == "number", F.floor(F.abs(v.cast("double"))) * F.signum(v.cast("double")))
        .when(k == "boolean", F.when(v.cast("boolean"), F.lit(1)).otherwise(F.lit(0)))
        .when(k == "string", F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("long")))
    ).cast("long")


def as_text(v: Column, k: Column, raw: Column, default: str = "") -> Column:
    """A value of kind k as product text: strings as they are, numbers as
    written, booleans as 'True' or 'False', null or absent as the default."""
    return (
        F.when(k.isNull() | (k == "null"), F.lit(default))
        .when(k == "boolean", F.when(v.cast("boolean"), F.lit("True")).otherwise(F.lit("False")))
        .otherwise(raw)
    )
