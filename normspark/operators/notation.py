"""Parse the two skill columns of posting rows, natively where the shape allows.

Rows whose skill texts have a regular shape are parsed with Spark SQL functions. The few
others are parsed by an Arrow-batched pandas UDF holding the pure-Python definition. Both
run in one projection: the UDF receives NULL for every row the native path covers and skips
it without parsing, so the table is read once and only irregular rows cost Python work.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from normspark.functions import skills as S
from normspark.functions.skills import PARSED_COLUMNS, PARSED_STRUCT, parse_both
from normspark.functions.text import blank_to_null, null_if_missing, strip


# Ship the parser with the task itself, so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(S)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(PARSED_STRUCT)
def _parse_rows(skills: pd.Series, types: pd.Series, todo: pd.Series) -> pd.DataFrame:
    out = {name: [None] * len(todo) for name in PARSED_COLUMNS}
    for i in todo.to_numpy().nonzero()[0]:
        a, b = skills.iat[i], types.iat[i]
        parsed = parse_both(None if pd.isna(a) else a, None if pd.isna(b) else b)
        for name in PARSED_COLUMNS:
            out[name][i] = parsed[name]
    return pd.DataFrame(out, columns=PARSED_COLUMNS)


def prepared_text(c):
    """Skill text as parsing reads it: missing tokens NULL, stripped, blank NULL."""
    return blank_to_null(strip(null_if_missing(c)))


def parse_skill_notation(df: DataFrame, skills_col: str = "job_skills", types_col: str = "job_type_skills") -> DataFrame:
    """Add the parsed skill columns to ``df``.

    Added: ``_skills_canon`` and ``_type_canon`` (canonical JSON text, or the stripped text
    when neither JSON nor a Python literal), ``_skills_kind`` and ``_type_kind`` (missing,
    json_list, object, other_json, text), ``_skills_marts`` (items of a JSON list),
    ``_skills_strict`` (skills from any notation), ``_type_entries`` (list-valued entries of
    an object, in key order) and ``_type_all_lists``.
    """
    base = df.columns
    sv, tv = prepared_text(F.col(skills_col)), prepared_text(F.col(types_col))
    texts = df.select(*base, sv.alias("_skills_text"), tv.alias("_types_text"))
    sv, tv = F.col("_skills_text"), F.col("_types_text")
    ok = S.native_ok(sv, tv)
    flagged = texts.withColumn("_native", ok)
    native_cols = {**S.native_skills(sv), **S.native_types(tv)}
    native = F.struct(*[native_cols[name].alias(name) for name in PARSED_COLUMNS]).cast(PARSED_STRUCT)
    irregular = ~F.col("_native")
    fallback = _parse_rows(F.when(irregular, sv), F.when(irregular, tv), irregular)
    parsed = flagged.select(*base, F.when(F.col("_native"), native).otherwise(fallback).alias("_parsed"))
    return parsed.select(*base, *[F.col("_parsed")[name].alias(name) for name in PARSED_COLUMNS])
