"""Small XML helpers for protocol and spread documents.

Protocols and spreads are dimension files (a handful per site, a few kB each), held as text
in the landing listing. Spark's ``xpath_*`` functions abort the job on a malformed document,
so well-formedness is decided here, per document, in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELECTRODE_FIELDS = ("Id", "X", "Y", "SwitchAddress")

ELECTRODE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id_text", T.StringType()),
    T.StructField("x_text", T.StringType()),
    T.StructField("y_text", T.StringType()),
    T.StructField("switch_address_text", T.StringType()),
]))


def _parse(doc):
    if doc is None:
        return None
    try:
        return ET.fromstring(doc.encode("utf-8"))
    except (ET.ParseError, ValueError):
        return None


@F.pandas_udf(T.LongType())
def count_rx(content: pd.Series) -> pd.Series:
    """Number of elements named exactly ``Rx`` at any depth; NULL for missing or malformed XML."""
    out = []
    for doc in content:
        root = _parse(doc)
        out.append(None if root is None else sum(1 for e in root.iter() if e.tag == "Rx"))
    return pd.Series(out, dtype="Int64")


@F.pandas_udf(ELECTRODE_SCHEMA)
def electrodes(content: pd.Series) -> pd.Series:
    """Raw ``Id``, ``X``, ``Y``, ``SwitchAddress`` texts of every ``Electrode`` element, in
    document order; NULL for missing or malformed XML."""
    out = []
    for doc in content:
        root = _parse(doc)
        if root is None:
            out.append(None)
            continue
        rows = []
        for e in root.iter():
            if e.tag != "Electrode":
                continue
            vals = []
            for name in ELECTRODE_FIELDS:
                child = e.find(name)
                vals.append(None if child is None else (child.text or ""))
            rows.append(dict(zip(("id_text", "x_text", "y_text", "switch_address_text"), vals)))
        out.append(rows)
    return pd.Series(out)
