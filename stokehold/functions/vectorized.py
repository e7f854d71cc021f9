"""Arrow-batched Python column functions (the slow path, used sparingly).

This module keeps its type hints evaluated (no postponed annotations),
because Spark reads them to choose the vectorized UDF mode.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stokehold.sources import xlsx


def _workbook_flags(payloads: pd.Series) -> pd.Series:
    return payloads.map(xlsx.is_workbook).astype(bool)


_UDFS = {}


def is_workbook(c) -> Column:
    """True when the bytes are a readable workbook archive with a sheet."""
    if "workbook" not in _UDFS:
        _UDFS["workbook"] = F.pandas_udf(_workbook_flags, "boolean")
    return _UDFS["workbook"](F.col(c) if isinstance(c, str) else c)
