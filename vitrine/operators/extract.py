"""extract_fields: pull located fields out of page bodies, one parse per page.

The parse runs in one ``arrow_udf`` that returns a struct of raw values: lists of
strings for ``Text`` locators and lists of structs for ``Records``. Of each Arrow
batch only a few pages at a time are held as Python objects. Cleaning, defaults, filtering and numbering are Spark column
expressions applied afterwards, so only this one step runs Python.

The UDF is marked nondeterministic so that Catalyst never duplicates it when a
later filter reads its output; filters on input columns still reach the scan
because they are placed before it.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.operators import htmltree
from vitrine.operators.htmltree import Records, Text
from vitrine.session import spread

cloudpickle.register_pickle_by_value(htmltree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSE_ERROR = "parse_error"
PAGES_AT_ONCE = 64  # pages whose located values are Python objects at the same time


def spark_type(loc) -> T.DataType:
    """Spark type of a locator's value."""
    if isinstance(loc, Text):
        return T.ArrayType(T.StringType(), containsNull=False)
    if isinstance(loc, Records):
        return T.ArrayType(
            T.StructType([T.StructField(n, spark_type(sub), False) for n, sub in loc.fields]),
            containsNull=False,
        )
    raise TypeError(f"not a locator: {loc!r}")


def _by_profile(locators) -> tuple[dict, bool]:
    """Normalise to {profile: {field: locator}}; True when keyed by profile."""
    values = list(locators.values())
    if values and all(isinstance(v, Mapping) for v in values):
        return {k: dict(v) for k, v in locators.items()}, True
    return {None: dict(locators)}, False


def result_schema(locators) -> T.StructType:
    table, _ = _by_profile(locators)
    types: dict[str, T.DataType] = {}
    for fields in table.values():
        for name, loc in fields.items():
            t = spark_type(loc)
            if types.setdefault(name, t) != t:
                raise ValueError(f"field {name!r} has different shapes across profiles")
    return T.StructType(
        [T.StructField(n, t, False) for n, t in sorted(types.items())]
        + [T.StructField("error", T.StringType(), True)]
    )


def _parse_udf(locators):
    table, keyed = _by_profile(locators)
    schema = result_schema(locators)
    arrow_type = to_arrow_type(schema)
    nothing = {f.name: None if f.name == "error" else [] for f in schema.fields}

    def located(body: str | None, prof: str | None) -> dict:
        if body is None:
            return nothing | {"error": PARSE_ERROR}
        try:
            doc = htmltree.parse_html(body)
        except (AssertionError, ValueError):  # what the HTML parser raises on broken markup
            return nothing | {"error": PARSE_ERROR}
        fields = table.get(prof if keyed else None) or {}
        values = {n: htmltree.evaluate(doc, doc.root, loc) for n, loc in fields.items()}
        doc.release()
        return nothing | values

    def parse_batch(html: pa.Array, profile: pa.Array) -> pa.Array:
        done = [pa.array([], arrow_type)]
        for i in range(0, len(html), PAGES_AT_ONCE):
            pages = zip(html.slice(i, PAGES_AT_ONCE).to_pylist(), profile.slice(i, PAGES_AT_ONCE).to_pylist())
            done.append(pa.array([located(*page) for page in pages], arrow_type))
        return pa.concat_arrays(done)

    return F.arrow_udf(parse_batch, schema).asNondeterministic()


def parse_column(locators, html: Column | str = "html", profile: Column | str | None = None) -> Column:
    """Column holding the struct of located values (and ``error``) for each page."""
    udf = _parse_udf(locators)
    html_col = F.col(html) if isinstance(html, str) else html
    if profile is None:
        prof_col = F.lit(None).cast("string")
    else:
        prof_col = F.col(profile) if isinstance(profile, str) else profile
    return udf(html_col, prof_col)


def extract_fields(
    pages: DataFrame,
    locators,
    html: str = "html",
    profile: str | None = None,
    into: str = "raw",
    key: str = "page_id",
) -> DataFrame:
    """pages + ``into`` (struct of located values) + ``error`` ('parse_error' or null).

    ``locators`` is ``{field: Text | Records}`` for every row, or
    ``{profile: {field: locator}}`` to locate by the row's ``profile`` column.
    ``key`` names a column with few repeats, by which the pages are dealt over the tasks.
    """
    parsed = spread(pages, key).withColumn("__parsed", parse_column(locators, html, profile))
    fields = [f.name for f in result_schema(locators).fields if f.name != "error"]
    return parsed.select(
        "*",
        F.struct(*[F.col(f"__parsed.{n}").alias(n) for n in fields]).alias(into),
        F.col("__parsed.error").alias("error"),
    ).drop("__parsed")
