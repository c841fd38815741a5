"""Unicode folding that has no JVM built-in, as a vectorised pandas function.

Kept in its own module without postponed annotations: pandas functions read their
type hints at definition time.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _nfkc_casefold(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKC").str.casefold()


def nfkc_casefold(c: Column) -> Column:
    """Unicode NFKC normal form, case-folded; runs over Arrow batches."""
    return F.pandas_udf(_nfkc_casefold, "string")(c)
