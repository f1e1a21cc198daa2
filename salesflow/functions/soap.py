"""Extract element text from untrusted XML.

Spark's XPath functions fail the whole job on one malformed body and expand entities declared in a
DOCTYPE, so this module runs the standard library's parser over Arrow batches instead.
"""

from collections.abc import Mapping
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructField, StructType

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_NAMESPACE_SEPARATOR = "\x01"


def extract_element_texts(xml_col: str, element_by_field: Mapping[str, str]) -> Column:
    """Parse XML into a struct with one field per entry in ``element_by_field``.

    Each field holds all text within the first element with that local name, in any namespace and
    at any depth, trimmed. It is null if the element is missing or empty. The struct is null if
    the XML is malformed, uses an unbound prefix or has a DOCTYPE.
    """
    field_by_element = {element: name for name, element in element_by_field.items()}
    arrow_type = pa.struct([(name, pa.string()) for name in element_by_field])

    def reject_doctype(*_):
        raise expat.ExpatError("DOCTYPE is not allowed")

    def parse_document(document):
        chunks, element_stack, field_values = [], [], {}
        pending_fields = dict(field_by_element)

        def handle_start_element(tag, _attributes):
            element_stack.append(
                (
                    pending_fields.pop(tag.rpartition(_NAMESPACE_SEPARATOR)[2], None),
                    len(chunks),
                )
            )

        def handle_end_element(_tag):
            name, start_index = element_stack.pop()
            if name:
                field_values[name] = (
                    "".join(chunks[start_index:]).strip(_TRIM_CHARS) or None
                )

        parser = expat.ParserCreate(namespace_separator=_NAMESPACE_SEPARATOR)
        parser.StartDoctypeDeclHandler = reject_doctype
        parser.StartElementHandler = handle_start_element
        parser.EndElementHandler = handle_end_element
        parser.CharacterDataHandler = chunks.append
        try:
            parser.Parse(document or "", True)
        except expat.ExpatError:
            return None
        return field_values

    @arrow_udf(
        StructType([StructField(name, StringType()) for name in element_by_field])
    )
    def shred_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(document) for document in documents.to_pylist()], arrow_type
        )

    return shred_xml(xml_col)
