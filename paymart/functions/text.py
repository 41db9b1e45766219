"""Text expressions: blank tests, SHA-256 digests and a normal form for near-duplicates."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_kept_text(c: Column | str) -> Column:
    """True for text that is neither null nor empty after removing trailing U+0020 spaces.

    Only the plain space is trimmed, so a tab, a no-break space or a line break counts as
    content.  The plain ``!= ''`` test is repeated so that it can reach the Parquet scan.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit("")) & (F.rtrim(c) != F.lit(""))


def sha256_digest(c: Column | str, encoding: str = "UTF-8") -> Column:
    """The 32-byte SHA-256 of the text's bytes; null stays null.

    Digests of NVARCHAR text made by SQL Server are over UTF-16LE.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.unhex(F.sha2(c if encoding == "UTF-8" else F.encode(c, encoding), 256))


#: Field metadata that names the encoding behind stored digests; without it they are over UTF-8.
ENCODING = "paymart.encoding"


def digest_encoding(stored: DataFrame, digest: str = "Hashed_Comments") -> str:
    """The text encoding that the stored digests of a dictionary were made with."""
    return stored.schema[digest].metadata.get(ENCODING, "UTF-8")


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(c)


def comparable_user(c: Column | str) -> Column:
    """A user id compared without case or surrounding U+0020 blanks."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(c, F.lit(" ")))


def _normal_form(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(folded.split())


def _normal_forms(texts: pd.Series) -> pd.Series:
    return texts.map(_normal_form)


def normal_form(c: Column | str) -> Column:
    """Unicode NFKC, full case folding, white-space runs to one space, ends trimmed.

    Full case folding and NFKC have no JVM built-in, so this small helper runs as a
    pandas UDF in Arrow batches; callers apply it to distinct texts only.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.pandas_udf(_normal_forms, "string")(c)
