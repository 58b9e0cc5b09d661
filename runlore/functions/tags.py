"""Parsing and formatting of job tags, which are stored as JSON object strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlore.functions.columns import ColumnOrName
from runlore.functions.display import or_default

NO_TAGS = "—"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Match a number that loses precision as a double, plus the text since the last match; skip strings.
_LONG_NUMBER = r"-?(?=[0-9.]{17}|[0-9.]+[eE][+-]?[0-9]{3})[0-9.eE+-]+"
_UP_TO_LONG_NUMBER = (
    rf'\G((?:"(?:[^"\\]|\\.)*+"|(?!{_LONG_NUMBER})[^"])*+)({_LONG_NUMBER})'
)
# These numbers are parsed as strings, delimited by this Unicode noncharacter.
_NUMBER_SENTINEL = "\ufdd0"


def _parse_json_object(
    tags: ColumnOrName, schema: str, guard_numbers: bool = False
) -> Column:
    """Parse JSON strictly, returning null unless the input is exactly one object.

    Spark's parser ignores trailing content after the first value. To detect it, check that the
    input forms an array of length 1 when wrapped in brackets, and length 2 with an extra element.
    """
    is_single_value = F.json_array_length(F.format_string("[%s]", tags)) == 1
    no_trailing_content = F.json_array_length(F.format_string("[%s,0]", tags)) == 2
    if guard_numbers:
        tags = F.regexp_replace(
            tags, _UP_TO_LONG_NUMBER, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
        )
    return F.when(
        is_single_value & no_trailing_content, F.from_json(tags, schema, _STRICT_JSON)
    )


def parse_tags(tags: ColumnOrName) -> Column:
    """Parse tags into an array of ``key``/``value`` structs in first-seen order; null if invalid.

    Duplicate keys keep their last value. Strings are decoded, JSON null becomes SQL null, and other
    values are returned as compact JSON strings.
    """

    def deduplicate_keys(entries: Column) -> Column:
        return F.transform(
            F.array_distinct(entries["key"]),
            lambda key: F.element_at(
                F.filter(entries, lambda entry: entry["key"] == key), -1
            ),
        )

    parsed = F.transform_values(
        _parse_json_object(tags, "map<string, string>", guard_numbers=True),
        lambda _, value: F.regexp_replace(
            value, f'"?{_NUMBER_SENTINEL}([0-9.eE+-]+){_NUMBER_SENTINEL}"?', "$1"
        ),
    )
    # Bind the entries to a lambda variable via a one-element array to avoid reparsing for each key.
    return F.transform(F.array(F.map_entries(parsed)), deduplicate_keys)[0]


def get_string_tag(tags: ColumnOrName, key: str) -> Column:
    """Return a tag's value if it is a JSON string, otherwise null."""
    value = _parse_json_object(tags, f"`{key}` variant")[key]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def render_tags(tags: ColumnOrName) -> Column:
    """Render tags as comma-separated `key:value` inline code, or a dash if there are none."""
    items = F.transform(
        parse_tags(tags),
        lambda tag: F.format_string("`%s:%s`", tag["key"], tag["value"]),
    )
    return or_default(F.array_join(items, ", "), NO_TAGS)


def default_tags(job_type: ColumnOrName, env: str = "production") -> Column:
    """Build default tags for an untagged job: ``env``, and the lowercase job type as ``team``."""
    return F.to_json(F.struct(F.lit(env).alias("env"), F.lower(job_type).alias("team")))
