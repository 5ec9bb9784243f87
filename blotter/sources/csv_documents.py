"""City exports stored as text: one complete CSV document per row.

A document is split into records and fields inside one Spark expression, so
line breaks within quotes are no obstacle, and a table of many documents is
parsed in parallel however its files are laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quote opens a field only at its start; anywhere else it is text. Quotes that open a field are always closed.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'(?:{QUOTED}[^,\n]*+|[^",\n][^,\n]*+)?+'
RECORD = rf"{FIELD}(?:,{FIELD})*+"
INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"
ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _typed(text: Column, kind: T.DataType) -> Column:
    """A field as a value of its column's type; NULL if it has another form."""
    text = F.nullif(text, F.lit(""))
    if isinstance(kind, T.StringType):
        return text
    form = ISO_SECONDS if isinstance(kind, T.TimestampNTZType) else INTEGER if isinstance(kind, T.IntegralType) else NUMBER
    return F.when(text.rlike(form), text).try_cast(kind)


def _unquoted(field: Column) -> Column:
    """A field without the quotes around it; what follows them stays."""
    inner = F.regexp_extract(field, rf"^{QUOTED}", 0)
    text = F.replace(F.substring(inner, F.lit(2), F.length(inner) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(text, F.substring(field, F.length(inner) + 1, F.length(field)))).otherwise(field)


def record_fields(documents: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and the ``fields`` of every record as text; see :func:`read_documents`."""
    unmarked = F.regexp_replace(body, "^\ufeff", "")
    lines = F.transform(F.regexp_extract_all(unmarked, F.lit(RECORD), 0), lambda r: F.regexp_replace(r, r"\r\z", ""))
    records = F.filter(lines, lambda r: r != "")
    rows = documents.select(*keep, F.posexplode(records).alias("at", "record")).where("at > 0")
    written = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(f",({FIELD})"), 1)
    return rows.select(*keep, F.transform(written, _unquoted).alias("fields"))


def field_values(schema: T.StructType) -> list[Column]:
    """The columns of ``schema`` from the ``fields`` of a record."""
    return [_typed(F.get("fields", F.lit(k)), f.dataType).alias(f.name) for k, f in enumerate(schema)]


def untyped_fields(schema: T.StructType) -> Column:
    """How many of a record's ``fields`` hold text that is no value of their column's type."""
    others = [(k, f) for k, f in enumerate(schema) if not isinstance(f.dataType, T.StringType)]
    lost = [(F.get("fields", F.lit(k)) != "") & F.col(f.name).isNull() for k, f in others]
    return sum((F.coalesce(x, F.lit(False)).cast("int") for x in lost), F.lit(0))


def read_documents(documents: DataFrame, schema: T.StructType, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """The records of all documents as rows of ``schema``, after the columns ``keep`` of their document.

    The first record of a document is its header and is skipped whatever it
    says; fields bind by position. Records end in LF or CRLF, and blank lines
    are none. In a field that starts with a quote, commas and line breaks are
    text and a doubled quote is one quote; quotes inside other fields are
    text. Empty fields, missing last ones and those that are no value of their
    column's type are NULL; surplus fields are ignored. A NULL or empty
    document has no records. A document and its records must fit in a task's
    memory, so read large exports from files instead (``sources.feeds``).
    """
    return record_fields(documents, body, keep).select(*keep, *field_values(schema))
