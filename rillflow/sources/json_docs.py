"""Multi-line JSON documents holding a ``users`` array, read through Spark's VARIANT type.

VARIANT keeps each JSON value's own type, so an id given as the string ``"17"`` can be
told apart from the integer 17, which a schema-on-read cast would silently merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Characters of a body from which its elements are read one by one.
LARGE = 1 << 24


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _typed_member(element: Column, name: str, json_type: str, spark_type: str) -> Column:
    member = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(_json_type(member) == json_type, F.try_variant_get(member, "$", spark_type))


def _in_brackets(body: Column) -> tuple[Column, Column]:
    """The body as the member of an object and as the element of an array. A parser stops at
    the end of the first value; inside both kinds of bracket, anything after it is an error."""
    return F.concat(F.lit('{"a":'), body, F.lit("}")), F.concat(F.lit("["), body, F.lit("]"))


def parse_documents(docs: DataFrame, body_col: str = "body", field: str = "users", large: int = LARGE) -> DataFrame:
    """Add ``_elements`` (the elements of the ``field`` array) and ``_status``: ``unparsable``
    when the body is not one valid JSON document, ``no_users`` when it is not an object with
    such an array, else ``ok`` (an empty array included).

    A body of over ``large`` characters may be more than one VARIANT holds. It is read with
    the array in its schema instead, so that only each element has to fit."""
    body = F.col(body_col)
    in_object, in_array = _in_brackets(body)
    is_large = F.coalesce(F.length(body) > large, F.lit(False))
    doc = F.when(~is_large & F.try_parse_json(in_array).isNotNull(), F.try_variant_get(F.try_parse_json(in_object), "$.a", "variant"))
    members = F.try_variant_get(F.col("_doc"), f"$.{field}", "variant")
    is_array = F.coalesce(_json_type(members).startswith("ARRAY"), F.lit(False))
    small = F.when(is_array, F.try_variant_get(F.col("_doc"), f"$.{field}", "array<variant>"))

    read = F.from_json(in_object, f"a struct<`{field}`:array<variant>>")["a"][field]
    valid = F.from_json(in_object, "a string")["a"].isNotNull() & (F.size(F.from_json(in_array, "array<string>")) == 1)
    found = docs.withColumn("_doc", doc).withColumn("_elements", F.when(is_large & valid, read).otherwise(small))
    unparsable = F.when(is_large, ~F.coalesce(valid, F.lit(False))).otherwise(F.col("_doc").isNull())
    status = F.when(F.col("_elements").isNotNull(), "ok").when(unparsable, "unparsable").otherwise("no_users")
    return found.withColumn("_status", status).drop("_doc")


def user_rows(docs: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("seq",), field: str = "users") -> DataFrame:
    """One row per element of each document's ``field`` array: ``keep`` columns, ``pos``,
    ``id`` (a JSON integer within 64 bits, else null), ``name`` and ``title`` (JSON
    strings as given, else null). Elements that are not objects give all three null."""
    parsed = parse_documents(docs, body_col, field).where(F.col("_status") == "ok")
    elements = parsed.select(*keep, F.posexplode("_elements").alias("pos", "_e"))
    e = F.col("_e")
    return elements.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        _typed_member(e, "id", "BIGINT", "bigint").alias("id"),
        _typed_member(e, "name", "STRING", "string").alias("name"),
        _typed_member(e, "title", "STRING", "string").alias("title"),
    )


def document_rejects(docs: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("seq", "file_name"), field: str = "users") -> DataFrame:
    """Documents that give no rows, with ``reason`` ``unparsable`` or ``no_users``."""
    parsed = parse_documents(docs, body_col, field)
    return parsed.where(F.col("_status") != "ok").select(*keep, F.col("_status").alias("reason"))
