"""SQL expressions for schemaless JSON documents stored as variants.

Each helper takes the SQL name of a variant and a dotted path (empty for the root). It returns a
SQL string, usable both in ``selectExpr`` and in the lambda of a higher-order function. Type
mismatches never raise an error, and a path through a non-object is treated as missing.
"""

from salesflow.functions.text import PLAIN_DECIMAL_PATTERN, to_number


def get_field(doc: str, path: str, as_type: str = "variant") -> str:
    """Extract a field as ``as_type``, returning null if it is missing or cannot be cast."""
    json_path = f"$.{path}" if path else "$"
    return f"try_variant_get({doc}, '{json_path}', '{as_type}')"


def get_fields(doc: str, path: str, *field_names: str) -> str:
    """Extract fields as a struct of variants; much cheaper than path lookups of missing fields."""
    return get_field(doc, path, _variant_struct_type(field_names))


def has_field(doc: str, path: str) -> str:
    """Check whether the field exists, even if its value is JSON null."""
    return f"({get_field(doc, path)} IS NOT NULL)"


def get_array_elements(doc: str, path: str, *field_names: str) -> str:
    """Extract array elements, optionally as structs of ``field_names``; null for a non-array."""
    return get_field(
        doc,
        path,
        f"array<{_variant_struct_type(field_names) if field_names else 'variant'}>",
    )


def is_string(doc: str, path: str) -> str:
    """Check whether the field is a JSON string."""
    return f"({_type_name(doc, path)} <=> 'STRING')"


def is_number(doc: str, path: str) -> str:
    """Check whether the field is a JSON number."""
    return f"coalesce({_type_name(doc, path)} RLIKE '^(BIGINT|DECIMAL|DOUBLE)', false)"


def text(doc: str, path: str = "", json_null: str = "NULL") -> str:
    """Extract a field as a string: empty for an object or array, null if missing or JSON null."""
    # Only strings can be cast to binary, so the common case needs just one lookup.
    string_value = f"string({get_field(doc, path, 'binary')})"
    is_container = f"endswith({_type_name(doc, path)}, '>')"
    fallback = f"IF({is_container}, '', coalesce({get_field(doc, path, 'string')}, {json_null}))"
    return f"coalesce({string_value}, IF({has_field(doc, path)}, {fallback}, NULL))"


def literal_text(doc: str, path: str = "") -> str:
    """Like ``text``, but return the string ``null`` for JSON null."""
    return text(doc, path, json_null="'null'")


def number(doc: str, path: str = "") -> str:
    """Extract a number or plain decimal string as a double; true becomes 1 and anything else 0."""
    parsed_value = to_number(get_field(doc, path, "string"))
    return f"IF({is_string(doc, path)}, {parsed_value}, coalesce({get_field(doc, path, 'double')}, 0D))"


def get_bigint(doc: str, path: str) -> str:
    """Like ``number``, but truncate to BIGINT and return 0 on overflow."""
    integer_part = (
        f"regexp_extract({get_field(doc, path, 'string')}, {PLAIN_DECIMAL_PATTERN}, 1)"
    )
    parsed_value = f"try_cast({integer_part} AS BIGINT)"
    return f"coalesce(IF({is_string(doc, path)}, {parsed_value}, {get_field(doc, path, 'bigint')}), 0L)"


def json_object_prefix(**values: str) -> str:
    """Serialize scalar fields as the start of a JSON object, ending with a trailing comma.

    Null values are omitted; at least one value must be non-null.
    """
    entries = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return f"rtrim('}}', to_json(named_struct({entries}), map('ignoreNullFields', 'true'))) || ','"


def json_object_suffix(doc: str, **replaced: str) -> str:
    """Serialize the object ``doc`` as JSON without its opening brace.

    Each keyword names a field to omit when its condition is true; at least one field must remain.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN NOT ({condition})" for name, condition in replaced.items()
    )
    fields = f"try_cast({doc} AS MAP<STRING, VARIANT>)"
    return f"substr(to_json(map_filter({fields}, (name, _) -> CASE name {cases} ELSE true END)), 2)"


def with_fields(doc: str, **values: str) -> str:
    """Serialize the object ``doc`` as JSON with scalar fields added or overwritten.

    Null values leave fields unchanged. String concatenation is much faster than building variants.
    """
    replace_conditions = {
        name: f"{value} IS NOT NULL" for name, value in values.items()
    }
    return f"{json_object_prefix(**values)} || {json_object_suffix(doc, **replace_conditions)}"


def _type_name(doc: str, path: str) -> str:
    return f"schema_of_variant({get_field(doc, path)})"


def _variant_struct_type(field_names: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"
