"""Text cleaning: HTML to plain text with built-in regular expressions, and Unicode folding
(NFKC plus full case folding), which Spark has no built-in for, as an Arrow-batched pandas UDF."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# HTML entities decoded in summaries, as (entity, text) pairs; &amp; is decoded last so that
# an escaped entity such as "&amp;lt;" becomes the literal text "&lt;".
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\u00a0"), ("&amp;", "&")]


@pandas_udf(StringType())
def _nfkc_casefold(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).casefold())


@pandas_udf(StringType())
def _title_key(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else " ".join(unicodedata.normalize("NFKC", v).casefold().split()))


def fold_case_nfkc(c: Column) -> Column:
    """Unicode NFKC form, then full case folding (so 'ß' matches 'ss' and 'Ｆ' matches 'f')."""
    return _nfkc_casefold(c)


def title_key(c: Column) -> Column:
    """NFKC + case folding with outer white space removed and inner runs made one space."""
    return _title_key(c)


def normalise_spaces(c: Column) -> Column:
    """Collapse runs of Unicode white space to one space and strip the ends."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "), F.lit(" "))


def word_tokens(c: Column) -> Column:
    """Maximal runs of Unicode letters and digits, as an array."""
    return F.regexp_extract_all(c, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def html_to_text(c: Column) -> Column:
    """Strip tags, decode the common entities, collapse white space and trim."""
    text = F.regexp_replace(c, r"<[^>]*>", "")
    for entity, plain in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "), F.lit(" "))
