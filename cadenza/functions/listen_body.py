"""Parsing of raw listen request bodies.

A listen arrives as the JSON body of a POST.  Only ``user_id`` and
``track_id`` matter; every other field is ignored.  A body is accepted when
it is a JSON object whose two IDs are strings or numbers (a number becomes
its decimal text, so ``7`` and ``"7"`` name the same user).  Otherwise it is
rejected with the first reason that applies:

* ``malformed``      NULL, empty, invalid JSON (also with text after its end), or not an object
* ``missing_field``  ``user_id`` or ``track_id`` absent
* ``bad_value``      an ID that is null, a boolean, a list or an object

A repeated key has its last value.  Parsing uses Spark's VARIANT type, so it runs inside generated code and
tells an absent key (SQL NULL) from a JSON ``null`` (type ``VOID``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_MALFORMED = "malformed"
REASON_MISSING = "missing_field"
REASON_BAD_VALUE = "bad_value"

# Variant value types accepted as an ID: text and every numeric type.
_ID_TYPE_PATTERN = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _id_text(value: str, kind: str, raw: Column) -> Column:
    """The text of an ID.  Numbers that only fit a double keep all digits of a whole number and have no exponent."""
    number = F.variant_get(value, "$", "double")
    digits = F.coalesce(number.try_cast("decimal(38,0)").cast("string"), F.when(F.abs(number) < float("inf"), F.format_string("%.0f", number)))
    whole = F.when(raw.rlike("^-?[0-9]+$"), raw).when(number == F.rint(number), digits)
    text = F.variant_get(value, "$", "string")
    return F.when(F.col(kind) == "DOUBLE", F.coalesce(whole, text)).otherwise(text)


def with_listen_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``is_object``, ``user_id``, ``track_id`` and ``reason`` (NULL when accepted).

    The body is parsed once into a VARIANT column and the later steps read
    that column: written as one nested expression, the parse would be
    repeated inside every conditional branch, which common-subexpression
    elimination does not reach.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops at the end of the first value.  Only a body that is one whole value is valid both as a list's
    # element and as a key's value.
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.col(body), F.lit(after)))
    parsed = df.withColumn("_lb_list", inside("[", "]")).withColumn("_lb_key", inside('{"v":', "}"))
    parsed = parsed.withColumn("_lb_v", F.when(F.col("_lb_key").isNotNull(), F.variant_get("_lb_list", "$[0]", "variant")))
    fields = parsed.withColumn(
        "_lb_obj", F.coalesce(F.schema_of_variant("_lb_v").startswith("OBJECT"), F.lit(False))
    ).withColumn("_lb_u", F.variant_get("_lb_v", "$.user_id", "variant")).withColumn(
        "_lb_t", F.variant_get("_lb_v", "$.track_id", "variant")
    )
    typed = fields.withColumn("_lb_ut", F.when(F.col("_lb_obj"), F.schema_of_variant("_lb_u"))).withColumn(
        "_lb_tt", F.when(F.col("_lb_obj"), F.schema_of_variant("_lb_t"))
    )
    u_ok = F.col("_lb_ut").rlike(_ID_TYPE_PATTERN)
    t_ok = F.col("_lb_tt").rlike(_ID_TYPE_PATTERN)
    reason = (
        F.when(~F.col("_lb_obj"), F.lit(REASON_MALFORMED))
        .when(F.col("_lb_ut").isNull() | F.col("_lb_tt").isNull(), F.lit(REASON_MISSING))
        .when(~(u_ok & t_ok), F.lit(REASON_BAD_VALUE))
    )
    out = typed.select(
        "*",
        F.col("_lb_obj").alias("is_object"),
        F.when(u_ok, _id_text("_lb_u", "_lb_ut", F.get_json_object(body, "$.user_id"))).alias("user_id"),
        F.when(t_ok, _id_text("_lb_t", "_lb_tt", F.get_json_object(body, "$.track_id"))).alias("track_id"),
        reason.alias("reason"),
    )
    return out.drop("_lb_list", "_lb_key", "_lb_v", "_lb_obj", "_lb_u", "_lb_t", "_lb_ut", "_lb_tt")


def keep_rejected_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Blank the raw body of accepted rows so only rejected bodies travel further."""
    return df.withColumn(body, F.when(F.col("reason").isNotNull(), F.col(body)))
