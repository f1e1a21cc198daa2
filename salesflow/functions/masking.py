"""Mask JSON objects embedded in free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    when,
)

_OBJECT_START_PATTERN = r'\{\s*+\\*+"'
_TOKEN_PATTERN = rf'{_OBJECT_START_PATTERN}|[{{}}]|\\*+"|\\++|[^{{}}"\\]++'


def mask_json_objects(column: str, mask: str) -> Column:
    """Replace each JSON object in the text with ``mask``, at any level of nesting or escaping.

    Text outside the objects is preserved. For a truncated object, any words after its last value
    are also preserved.
    """

    def consume_token(state: Column, token: Column) -> Column:
        is_quote = token.endswith('"')
        is_open_brace = token.startswith("{")
        num_backslashes = length(token) - length(replace(token, lit("\\")))
        # Each level of escaping doubles the backslashes, so the count before the object's first
        # quote determines which later quotes are string delimiters.
        is_delimiter = is_quote & (
            (num_backslashes - state.slashes) % (2 * state.slashes + 2) == 0
        )
        depth_delta = when(state.quoted, 0).otherwise(
            is_open_brace.cast("int") - (token == "}").cast("int")
        )
        in_object_state = _build_parser_state(
            state.text,
            state.depth + depth_delta,
            state.slashes,
            state.quoted != is_delimiter,
            token,
        )
        object_start_state = _build_parser_state(
            concat(state.text, lit(mask)), 1, num_backslashes, True
        )
        return (
            when(state.depth > 0, in_object_state)
            .when(is_open_brace & is_quote, object_start_state)
            .otherwise(_build_parser_state(concat(state.text, token)))
        )

    def finalize(state: Column) -> Column:
        trailing_text = regexp_extract(state.last, r"(?s)\s\p{L}.*", 0)
        return concat_ws("", state.text, when(~state.quoted, trailing_text))

    masked = aggregate(
        regexp_extract_all(column, lit(_TOKEN_PATTERN), 0),
        _build_parser_state(""),
        consume_token,
        finalize,
    )
    return when(col(column).rlike(_OBJECT_START_PATTERN), masked).otherwise(col(column))


def _build_parser_state(
    text, depth=0, num_backslashes=0, in_string=False, last_token=""
) -> Column:
    fields = {
        "text": text,
        "depth": depth,
        "slashes": num_backslashes,
        "quoted": in_string,
        "last": last_token,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
