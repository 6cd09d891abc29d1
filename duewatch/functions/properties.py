"""Parse and serialize the JSON properties of rosters and their pages."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions import json_text
from duewatch.functions.text import strip

# The roster property that flags a customer as delinquent, and its two values.
FLAG_PROPERTY = "Inadimplente?"
DELINQUENT = "Sim"
NOT_DELINQUENT = "Não"

# Request body templates. The roster service expects text in `text.content`.
_REQUEST_PROPERTIES_TEMPLATE = '{%s:{"title":[{"text":{"content":%s}}]},%s:{"rich_text":[{"text":{"content":%s}}]}}'
ADD_FLAG_REQUEST = '{"properties":{"%s":{"rich_text":{}}}}' % FLAG_PROPERTY
_UPDATE_REQUEST_TEMPLATE = '{"properties":%s}'
_CREATE_REQUEST_TEMPLATE = '{"parent":{"database_id":%s},"properties":%s}'

# Stored properties in the service's response format, which returns text in `plain_text`.
_TEXT_PROPERTY_DEFINITION = '{"type":"rich_text","rich_text":{}}'
_STORED_TEXT_TEMPLATE = '{"type":"rich_text","rich_text":[{"plain_text":%s}]}'
_STORED_TITLE_TEMPLATE = '{"type":"title","title":[{"plain_text":%s}]}'


def format_flag(is_delinquent: Column) -> Column:
    """Convert a boolean to the flag's string value; null is treated as not delinquent."""
    return F.when(is_delinquent, DELINQUENT).otherwise(NOT_DELINQUENT)


def parse(text: Column) -> Column:
    """Parse properties JSON into `(name, value)` pairs; empty if it is not a valid JSON object."""
    return F.when(json_text.is_valid(text), json_text.members(text)).otherwise(
        F.array()
    )


def names(properties: Column) -> Column:
    """Return the distinct property names in source order."""
    return F.array_distinct(properties["name"])


def get_declared_type(properties: Column, name: Column) -> Column:
    """Return the type declared for a property in a roster's metadata."""
    declared_type = _get_member(json_text.get_member_value(properties, name), "type")
    return F.get(json_text.decode_strings(F.array(declared_type)), 0)


def get_declared_title_property(properties: Column) -> Column:
    """Return the name of the first property declared as the title in a roster's metadata."""

    def is_title(definition: Column) -> Column:
        has_title_type = F.from_json(definition, "type string")["type"] == "title"
        return has_title_type | F.array_contains(
            F.json_object_keys(definition), "title"
        )

    return _find_first_property_name(properties, is_title)


def infer_title_property(properties: Column) -> Column:
    """Return the name of the first page property that contains a `title` array."""
    return _find_first_property_name(
        properties, lambda value: _get_member(value, "title").startswith("[")
    )


def extract_title(properties: Column, title_property: Column) -> Column:
    """Extract a page's trimmed title from an object with a `title` array or from a bare array."""
    title_json = json_text.get_member_value(properties, title_property)
    fragments = json_text.evaluate_once(
        title_json, lambda value: F.coalesce(_get_member(value, "title"), value)
    )
    return json_text.evaluate_once(
        strip(_extract_plain_text(fragments)), _null_if_empty
    )


def extract_flag(properties: Column) -> Column:
    """Extract a page's current flag value, untrimmed; null if missing or empty."""
    fragments = _get_member(
        json_text.get_member_value(properties, FLAG_PROPERTY), "rich_text"
    )
    return json_text.evaluate_once(_extract_plain_text(fragments), _null_if_empty)


def with_flag_definition(properties: Column) -> Column:
    """Return a roster's metadata JSON with the flag appended as a text property."""
    definition = _build_pair(F.lit(FLAG_PROPERTY), F.lit(_TEXT_PROPERTY_DEFINITION))
    return json_text.build_object(F.array_append(properties, definition))


def with_flag(properties: Column, value: Column) -> Column:
    """Return a page's properties JSON with the flag set and placed last; others are unchanged."""
    other_pairs = F.filter(properties, lambda pair: pair["name"] != FLAG_PROPERTY)
    flag_pair = _build_pair(
        F.lit(FLAG_PROPERTY),
        F.format_string(_STORED_TEXT_TEMPLATE, json_text.quote(value)),
    )
    return json_text.build_object(F.array_append(other_pairs, flag_pair))


def build_title_properties(title_property: Column, name: Column) -> Column:
    """Build the properties of a page that has only a title."""
    return F.array(
        _build_pair(
            title_property,
            F.format_string(_STORED_TITLE_TEMPLATE, json_text.quote(name)),
        )
    )


def build_update_request(title_property: Column, name: Column, value: Column) -> Column:
    """Build the request body that updates the title and flag of an existing page."""
    return F.format_string(
        _UPDATE_REQUEST_TEMPLATE, _build_request_properties(title_property, name, value)
    )


def build_create_request(
    roster_id: Column, title_property: Column, name: Column, value: Column
) -> Column:
    """Build the request body that creates a page in the given roster."""
    request_properties = _build_request_properties(title_property, name, value)
    return F.format_string(
        _CREATE_REQUEST_TEMPLATE, json_text.quote(roster_id), request_properties
    )


def _build_request_properties(
    title_property: Column, name: Column, value: Column
) -> Column:
    template_args = (title_property, name, F.lit(FLAG_PROPERTY), value)
    return F.format_string(
        _REQUEST_PROPERTIES_TEMPLATE, *map(json_text.quote, template_args)
    )


def _build_pair(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _get_member(value: Column, name: str) -> Column:
    return json_text.get_member_value(json_text.members(value), name)


def _find_first_property_name(
    properties: Column, predicate: Callable[[Column], Column]
) -> Column:
    matches = F.filter(properties, lambda pair: predicate(pair["value"]))
    return json_text.evaluate_once(F.get(matches, 0)["name"], _null_if_empty)


def _extract_plain_text(fragments: Column) -> Column:
    texts = F.transform(
        json_text.elements(fragments),
        lambda fragment: _get_member(fragment, "plain_text"),
    )
    return F.array_join(json_text.decode_strings(texts), "")


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
