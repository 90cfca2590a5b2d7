"""Skill-list notations: JSON, Python literals, plain comma-separated text.

Skill columns arrive as a JSON list, a Python list or tuple literal, a JSON or Python dict of
category to list, comma-separated words, a bare word, or broken text. Two implementations agree
on every value:

* a native one, built from Spark SQL functions, for the regular shapes that make up almost all
  rows (lists of plain quoted strings, dicts of such lists, plain words with commas);
* a pure-Python one for everything else, run through an Arrow-batched pandas UDF by
  ``normspark.operators.notation``. It also serves tests as the brute-force definition.
"""

from __future__ import annotations

import ast
import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normspark.functions.text import strip

# ---------------------------------------------------------------------------------------------
# Pure Python definitions
# ---------------------------------------------------------------------------------------------

KIND_MISSING = "missing"
KIND_LIST = "json_list"
KIND_OBJECT = "object"
KIND_OTHER_JSON = "other_json"
KIND_TEXT = "text"


# Halves of a character pair, as a cut-off emoji escape leaves them. UTF-8 cannot hold them.
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def _escaped_halves(text: str) -> str:
    return _HALF_CHARACTER.sub(lambda m: f"\\u{ord(m[0]):04x}", text)


def _without_halves(text: str) -> str:
    return _HALF_CHARACTER.sub("\ufffd", text)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_notation(s: str):
    """Read stripped text as JSON, else as a Python literal. Returns ``(ok, value)``."""
    try:
        return True, json.loads(s, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        pass
    try:
        return True, ast.literal_eval(s)
    except Exception:
        return False, None


def kind_of(value) -> str:
    if isinstance(value, (list, tuple)):
        return KIND_LIST
    if isinstance(value, dict):
        return KIND_OBJECT
    return KIND_OTHER_JSON


def canonical_json(s: str | None) -> tuple[str, str | None]:
    """``(kind, text)``: JSON text (non-ASCII kept) for JSON or a Python literal, else ``s``.

    Half a character stays escaped in JSON text. Skill names hold U+FFFD in its place.
    """
    if s is None or s.strip() == "":
        return KIND_MISSING, None
    s = s.strip()
    ok, value = parse_notation(s)
    if ok:
        try:
            # Reading the text back merges keys that become equal as text; the later value stays.
            value = json.loads(json.dumps(value, allow_nan=False))
            return kind_of(value), _escaped_halves(json.dumps(value, ensure_ascii=False))
        except (TypeError, ValueError):
            pass
    return KIND_TEXT, s


def _as_text(x) -> str:
    return _without_halves(x if isinstance(x, str) else str(x))


def _json_item_text(x) -> str | None:
    if x is None:
        return None
    return _without_halves(x if isinstance(x, str) else json.dumps(x, ensure_ascii=False))


def list_items(canonical: str | None) -> list | None:
    """Items of canonical JSON list text as text (JSON null items as None); None otherwise."""
    if canonical is None:
        return None
    try:
        value = json.loads(canonical)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    return [_json_item_text(x) for x in value]


def extract_skills(s: str | None) -> list[str]:
    """A posting's skill list from any notation.

    A list or tuple gives its non-null items; an object gives the non-null items of its list
    values in key order; anything else is split on commas. Items are stripped and empty ones
    dropped. Order, repeats and case are kept.
    """
    if s is None:
        return []
    s = s.strip()
    if not s:
        return []
    value = None
    try:
        value = json.loads(s, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        pass
    if not isinstance(value, (list, dict)):
        try:
            value = ast.literal_eval(s)
        except Exception:
            value = None
    if isinstance(value, (list, tuple)):
        items = [_as_text(x).strip() for x in value if x is not None]
    elif isinstance(value, dict):
        items = [_as_text(x).strip() for v in value.values() if isinstance(v, (list, tuple)) for x in v if x is not None]
    else:
        items = [piece.strip() for piece in s.split(",")]
    return [item for item in items if item]


def object_entries(s: str | None) -> tuple[list[dict], bool]:
    """List-valued entries of an object in key order, and whether every value is a string list.

    Each entry is ``{"key": k, "items": [...]}`` with items as text and null items as None.
    Values that are not lists are skipped. The flag is True only for an object whose values
    are all lists holding strings or nulls.
    """
    if s is None or s.strip() == "":
        return [], False
    ok, value = parse_notation(s.strip())
    if not ok or not isinstance(value, dict):
        return [], False
    entries, all_lists = [], True
    for key, val in {_key_text(k): v for k, v in value.items()}.items():
        if isinstance(val, (list, tuple)):
            if not all(x is None or isinstance(x, str) for x in val):
                all_lists = False
            entries.append({"key": key, "items": [None if x is None else _as_text(x) for x in val]})
        else:
            all_lists = False
    return entries, all_lists


def _key_text(key) -> str:
    """Object key as JSON writes it (numbers and booleans become their JSON text)."""
    try:
        return _without_halves(next(iter(json.loads(json.dumps({key: 0})))))
    except (TypeError, ValueError):
        return _without_halves(str(key))


def flatten_type_skills(s: str | None) -> list[str]:
    """The concatenated list values of an object, null items dropped, items stripped."""
    entries, _ = object_entries(s)
    return [x.strip() for e in entries for x in e["items"] if x is not None]


def parse_both(skills: str | None, types: str | None) -> dict:
    """Every derived value of the two skill columns of one row (the fallback path)."""
    skills_kind, skills_canon = canonical_json(skills)
    type_kind, type_canon = canonical_json(types)
    entries, all_lists = object_entries(types)
    return {
        "_skills_canon": skills_canon,
        "_skills_kind": skills_kind,
        "_skills_marts": list_items(skills_canon) if skills_kind == KIND_LIST else None,
        "_skills_strict": extract_skills(skills),
        "_type_canon": type_canon,
        "_type_kind": type_kind,
        "_type_entries": entries,
        "_type_all_lists": all_lists,
    }


PARSED_SCHEMA = (
    "_skills_canon string, _skills_kind string, _skills_marts array<string>, _skills_strict array<string>, "
    "_type_canon string, _type_kind string, _type_entries array<struct<key: string, items: array<string>>>, "
    "_type_all_lists boolean"
)
_TEXT_LIST = T.ArrayType(T.StringType())
ENTRY_TYPE = T.StructType([T.StructField("key", T.StringType()), T.StructField("items", _TEXT_LIST)])
PARSED_STRUCT = T.StructType(
    [
        T.StructField("_skills_canon", T.StringType()),
        T.StructField("_skills_kind", T.StringType()),
        T.StructField("_skills_marts", _TEXT_LIST),
        T.StructField("_skills_strict", _TEXT_LIST),
        T.StructField("_type_canon", T.StringType()),
        T.StructField("_type_kind", T.StringType()),
        T.StructField("_type_entries", T.ArrayType(ENTRY_TYPE)),
        T.StructField("_type_all_lists", T.BooleanType()),
    ]
)
PARSED_COLUMNS = [
    "_skills_canon", "_skills_kind", "_skills_marts", "_skills_strict",
    "_type_canon", "_type_kind", "_type_entries", "_type_all_lists",
]

# ---------------------------------------------------------------------------------------------
# Native shapes
# ---------------------------------------------------------------------------------------------

# Repeated groups are possessive (``*+``): they never give items back, so a list of any length
# is matched without deep recursion.
# A quoted string without quotes, backslashes or control characters inside, in either quote.
_PLAIN_STRING = r"""(?:'[^'"\\\x00-\x1f]*'|"[^'"\\\x00-\x1f]*")"""
_PLAIN_LIST = rf"\[ *(?:{_PLAIN_STRING}(?: *, *{_PLAIN_STRING})*+)? *\]"
# Whole value is a list of plain strings.
PLAIN_LIST = rf"^{_PLAIN_LIST}$"
# Whole value is an object whose keys are plain strings and whose values are plain lists.
PLAIN_OBJECT = rf"^\{{ *(?:{_PLAIN_STRING} *: *{_PLAIN_LIST}(?: *, *{_PLAIN_STRING} *: *{_PLAIN_LIST})*+)? *\}}$"
_OBJECT_KEY = r'"([^"]*)" *:'
# Characters that can make text JSON or a Python literal beyond bare numbers and keywords.
_LITERAL_MARKS = r"""[\[\]{}()'"\\#]"""
# Comma-separated pieces that are Python keyword constants.
_KEYWORD_PIECE = r"(?:\A|(?<=,))\s*(?:True|False|None)\s*(?=,|\z)"
# A character that cannot occur in a numeric literal, keyword pieces removed.
_NON_NUMERIC = r"[^\s0-9a-fA-FjJxXoObB_.+\-,]"
_JSON_WORD = r"^(?:true|false|null)$"


def _to_json_quotes(v: Column) -> Column:
    return F.translate(v, "'", '"')


def is_plain_list(v: Column) -> Column:
    return v.rlike(PLAIN_LIST)


def is_plain_words(v: Column) -> Column:
    """Text that neither JSON nor a Python literal can read: it is split on commas."""
    return (
        ~v.rlike(_LITERAL_MARKS)
        & ~v.rlike(_JSON_WORD)
        & F.regexp_replace(v, _KEYWORD_PIECE, "").rlike(_NON_NUMERIC)
    )


def is_plain_object(v: Column) -> Column:
    """An object of plain lists whose keys are all different."""
    keys = F.regexp_extract_all(_to_json_quotes(v), F.lit(_OBJECT_KEY), F.lit(1))
    return v.rlike(PLAIN_OBJECT) & (F.size(F.array_distinct(keys)) == F.size(keys))


def strip_items(arr: Column, drop_empty: bool) -> Column:
    out = F.transform(arr, lambda x: strip(x))
    return F.filter(out, lambda x: x != "") if drop_empty else out


def native_skills(v: Column) -> dict[str, Column]:
    """Derived values for a stripped skills text that is NULL, a plain list or plain words."""
    plain = is_plain_list(v)
    canon = F.when(v.isNull(), F.lit(None).cast("string")).when(plain, _to_json_quotes(v)).otherwise(v)
    marts = F.when(plain, F.from_json(_to_json_quotes(v), "array<string>"))
    words = F.split(v, ",")
    return {
        "_skills_canon": canon,
        "_skills_kind": F.when(v.isNull(), F.lit(KIND_MISSING)).when(plain, F.lit(KIND_LIST)).otherwise(F.lit(KIND_TEXT)),
        "_skills_marts": marts,
        "_skills_strict": F.when(v.isNull(), F.array().cast("array<string>")).otherwise(
            strip_items(F.when(plain, marts).otherwise(words), drop_empty=True)
        ),
    }


def native_types(v: Column) -> dict[str, Column]:
    """Derived values for a stripped category text that is NULL or a plain object."""
    canon = _to_json_quotes(v)
    as_map = F.from_json(canon, "map<string,array<string>>")
    entries = F.transform(F.map_entries(as_map), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("items")))
    return {
        "_type_canon": F.when(v.isNull(), F.lit(None).cast("string")).otherwise(canon),
        "_type_kind": F.when(v.isNull(), F.lit(KIND_MISSING)).otherwise(F.lit(KIND_OBJECT)),
        "_type_entries": F.when(v.isNull(), F.array().cast("array<struct<key: string, items: array<string>>>")).otherwise(entries),
        "_type_all_lists": v.isNotNull(),
    }


def native_ok(skills: Column, types: Column) -> Column:
    """True when both stripped texts have a shape the native path reads exactly."""
    skills_ok = skills.isNull() | is_plain_list(skills) | is_plain_words(skills)
    types_ok = types.isNull() | is_plain_object(types)
    return F.coalesce(skills_ok & types_ok, F.lit(False))


# ---------------------------------------------------------------------------------------------
# Columns derived from the parsed values
# ---------------------------------------------------------------------------------------------


def type_map(entries: Column, all_lists: Column) -> Column:
    """``map<string,array<string>>`` of an object whose values are all string lists, else NULL."""
    return F.when(all_lists, F.map_from_entries(entries))


def type_flat(entries: Column) -> Column:
    """All list items of an object in key order, null items dropped, each stripped."""
    return F.flatten(
        F.transform(entries, lambda e: F.transform(F.filter(e["items"], lambda x: x.isNotNull()), lambda x: strip(x)))
    )
