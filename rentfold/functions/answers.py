"""Parse the geocoder's JSON responses. A malformed body yields nulls instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)

# The fields read by the `from_json` fallback, which accepts duplicate keys and keeps the last value.
RESPONSE_SCHEMA = "status: variant, results: array<struct<geometry: struct<location: struct<lat: variant, lng: variant>>>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response(body: Column) -> Column:
    """Parse the body as a variant, or return null unless it is exactly one complete JSON object.

    The JSON parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array followed by its own digest, which is the second element only if there is none.
    Variants reject duplicate keys, so a body that fails to parse is reparsed with `RESPONSE_SCHEMA`.
    """
    digest = md5(body)
    wrapped_json = concat(lit("["), body, lit(',{"digest":"'), digest, lit('"}]'))
    parsed = try_parse_json(wrapped_json)
    full_response = when(
        try_variant_get(parsed, "$[1].digest", "string") == digest,
        try_variant_get(parsed, "$[0]", "variant"),
    )
    structs = from_json(
        wrapped_json,
        f"array<struct<{RESPONSE_SCHEMA}, digest: string>>",
        STRICT_JSON_OPTIONS,
    )
    fallback_response = when(
        get(structs, 1)["digest"] == digest, to_variant_object(get(structs, 0))
    )
    return when(
        body.rlike(r"^[ \t\r\n]*\{"), coalesce(full_response, fallback_response)
    )


def extract_status(response: Column) -> Column:
    """Return the response status, or null if it is not a JSON string."""
    status = try_variant_get(response, "$.status", "variant")
    return when(schema_of_variant(status) == "STRING", status.try_cast("string"))


def extract_candidates(response: Column) -> Column:
    """Return the candidates, best match first, or null if the response has no `results` array."""
    return try_variant_get(response, "$.results", "array<variant>")


def extract_coordinates(candidate: Column) -> dict[str, Column]:
    """Return a candidate's latitude and longitude. Each is null unless it is a JSON number."""

    def extract_number(path: str) -> Column:
        return to_json(try_variant_get(candidate, path, "variant")).try_cast("double")

    return {
        "latitude": extract_number("$.geometry.location.lat"),
        "longitude": extract_number("$.geometry.location.lng"),
    }
