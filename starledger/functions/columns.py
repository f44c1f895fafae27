"""Small column expressions shared by the load and the checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SINCE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def iso_to_ntz(text: Column) -> Column:
    """ISO-8601 text such as ``2024-01-01T01:00:00Z`` as a zone-less timestamp.

    The trailing ``Z`` is dropped and the wall-clock time kept; NULL or
    unparsable text gives NULL instead of failing the job.
    """
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def since_text(ts: Column) -> Column:
    """The cursor as the ``since`` value of a listing request."""
    return F.date_format(ts, SINCE_FORMAT)


def midnight(day) -> Column:
    """Midnight of a run date as a zone-less timestamp."""
    return F.lit(day).cast("date").cast("timestamp_ntz")


def page_shape(body: Column) -> Column:
    """'array' for a complete JSON array, 'not_array' for another JSON value,
    'not_json' for text that does not parse (for example a truncated array).

    ``json_array_length`` is NULL for anything but a complete array, and
    ``get_json_object`` on the root is NULL only when the text does not parse.
    Both run on the JVM inside the scan's generated code.
    """
    return (
        F.when(F.json_array_length(body).isNotNull(), F.lit("array"))
        .when(F.get_json_object(body, "$").isNotNull(), F.lit("not_array"))
        .otherwise(F.lit("not_json"))
    )
