"""JSON text as the warehouse stores it."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(col: Column | str) -> Column:
    """Write a time as yyyy-MM-dd HH:mm:ss.ffffff, dropping the fraction when it is zero."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")  # unlike date_format, this never passes through the session's time zone
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(text.contains("."), F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)).otherwise(text)


def one_json_value(text: Column | str) -> Column:
    """The text as a VARIANT, or NULL when it is not exactly one JSON value, white space aside.

    The JSON reader stops after the first value and ignores the rest. So the text is read as the
    first item of a list that ends with the text's own hash: only a single value leaves it there.
    """
    c = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(c)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def messages_json(col: Column | str) -> Column:
    """Serialise a message thread to a JSON array of {sender, message, timestamp} objects.

    List order is kept, NULL fields are written as JSON null, an empty list gives [] and a NULL
    list gives SQL NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_text = F.transform(
        c,
        lambda m: F.struct(
            m["sender"].alias("sender"),
            m["message"].alias("message"),
            timestamp_text(m["timestamp"]).alias("timestamp"),
        ),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.to_json(as_text, {"ignoreNullFields": "false"})
    )
