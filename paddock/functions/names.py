"""Name normal form, used only to report spellings that exact matching keeps apart.

Loads compare names as exact text. To show where that splits one course or
horse into several, names are mapped to a normal form: Unicode NFC, surrounding
white space removed, then full Unicode case folding. Spark has no built-in NFC
or full case folding, so this is a vectorised pandas UDF; callers apply it to
distinct names only, which keeps the Python work proportional to the
vocabulary rather than to the feed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normal_form_text(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().casefold()


@pandas_udf(T.StringType())
def _normal_form(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normal_form_text(s))


def normal_form(name: Column) -> Column:
    """The name's normal form (NFC, stripped, case-folded); null stays null."""
    return _normal_form(name)
