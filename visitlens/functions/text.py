"""Text folding for keys that should not split on case, spacing or Unicode form.

Spark has no built-in Unicode normalisation, so NFC runs in a vectorised
pandas UDF (Arrow batches, no per-row Python calls). The rest of a job stays in
built-in expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    folded = values.str.normalize("NFC").str.lower()
    folded = folded.str.replace(r"\s+", " ", regex=True).str.strip()
    return folded


def fold_text(col: Column | str) -> Column:
    """Unicode NFC, then lower case, outer white space removed, inner runs made one space."""
    return _fold(F.col(col) if isinstance(col, str) else col)
