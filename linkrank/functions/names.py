"""Name folding for spotting near-duplicate page names.

Spark has no Unicode normalisation function, so folding runs as an
Arrow-batched pandas UDF: NFC composition, then Unicode default lower-casing.
It is applied to distinct names only, never to link occurrences.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folded(name: str) -> str:
    """NFC form, then lower case; white space is left alone."""
    return unicodedata.normalize("NFC", name).lower()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """``folded`` for a string column; null stays null."""
    return names.map(lambda s: None if s is None else folded(s))
