"""Case- and accent-insensitive text keys.

fold(s) is s in Unicode canonical decomposition (NFD), with combining marks
removed, then lower-cased. Spaces, hyphens and dots are kept, so 'Asia ' and
'Asia' stay apart. This mirrors how a case- and accent-insensitive database
collation merges spellings.

Spark has no NFD normalisation, so the fold runs as an Arrow-batched pandas
UDF. Callers apply it to distinct values only (regions, names, categories),
never to every fact row, and join the folded keys back.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def fold_text(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.lower()


@pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold(c: str | Column) -> Column:
    return _fold_udf(F.col(c) if isinstance(c, str) else c)


def fold_keys(df: DataFrame, column: str, folded: str) -> DataFrame:
    """Distinct non-null values of `column` with their fold in `folded`."""
    return (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .withColumn(folded, fold(column))
    )
