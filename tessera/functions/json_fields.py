"""Field text and field types of JSON documents held as strings.

The text of a field is its string value; a JSON number gives its plain decimal text, and
a missing field, a JSON null, or a document that is not a JSON object gives NULL.
One strict parser decides everything: a document with text after the object, with single
quotes or with a repeated key is not a JSON object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Top-level fields of a reader registration document.
READER_FIELDS = ("pesel", "surname", "name", "phone", "city", "birth_date", "last_loan")


#: Of a parsed one-element array ``v``: whether that element is an object.
_HOLDS_OBJECT = "coalesce(schema_of_variant(try_variant_get(v, '$[0]', 'variant')) LIKE 'OBJECT<%' AND try_variant_get(v, '$[1]', 'variant') IS NULL, false)"


def _of_parsed_sql(doc_sql: str, expression: str) -> str:
    """``expression`` over ``v``, the document parsed once as the only element of an array;
    inside one, trailing text is an error or a second element."""
    return f"transform(array(try_parse_json('[' || {doc_sql} || ']')), v -> {expression})[0]"


def is_object_sql(doc_sql: str) -> str:
    """SQL test that a document parses as a JSON object (any other value is false)."""
    return _of_parsed_sql(doc_sql, _HOLDS_OBJECT)


def text_fields_sql(doc_sql: str, fields: Sequence[str]) -> str:
    """SQL struct holding the text of each named top-level field of a JSON object."""
    values = ", ".join(f"'{name}', try_variant_get(v, '$[0].{name}', 'string')" for name in fields)
    return _of_parsed_sql(doc_sql, f"CASE WHEN {_HOLDS_OBJECT} THEN named_struct({values}) END")


def is_json_object(doc: str) -> Column:
    """True when column ``doc`` holds a JSON object."""
    return F.expr(is_object_sql(f"`{doc}`"))


def json_text_fields(doc: str, fields: Sequence[str] = READER_FIELDS) -> Column:
    """Struct of the text of ``fields`` in column ``doc``; NULL for a non-object."""
    return F.expr(text_fields_sql(f"`{doc}`", fields))


def json_field_type(doc: str, field: str) -> Column:
    """JSON type of a top-level field: 'STRING', 'BIGINT', 'DOUBLE', 'VOID' (a JSON
    null), 'OBJECT<...>', 'ARRAY<...>' ..., or NULL when the field is absent or the
    document does not parse."""
    return F.expr(
        _of_parsed_sql(f"`{doc}`", f"schema_of_variant(try_variant_get(v, '$[0].{field}', 'variant'))")
    )
