"""Line-level operators over positioned rating lines ``(file_idx, line_no, line)``.

All of these are narrow: they run inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import header_id, strip_ws, to_int

KIND_BLANK = "blank"
KIND_HEADER = "header"
KIND_RATING = "rating"
# A rating line that was set aside because it breaks the line format.
KIND_MALFORMED = "malformed"

# A rating line in its usual spelling. Others may be well-formed too.
PLAIN_RATING = r"^[0-9]{1,9},[0-9]{1,9},[^,]*\z"

REASON_FIELD_COUNT = "field_count"
REASON_NOT_INTEGER = "not_integer"


def computed_once(value: Column) -> Column:
    """``value`` unchanged, but marked non-deterministic by an always-true random test.

    Filters on columns derived from it are then evaluated above the projection that
    computes it instead of being pushed below with the expression copied into them,
    which would re-run an expensive parse several times per row.
    """
    return F.when((F.rand(0) * F.lit(0.0)) == F.lit(0.0), value)


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line with outer white space removed."""
    return lines.withColumn("text", computed_once(strip_ws(F.col("line"))))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Trimmed lines that are not empty: ``file_idx, line_no, text``."""
    return (with_text(lines).filter(F.col("text") != "")
            .select("file_idx", "line_no", "text"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('blank', 'header' or 'rating') and ``header_id``.

    Expects ``text`` (see :func:`with_text`). A header is a trimmed line ending in ':';
    its id is the integer before the colon (null when that text is not an integer).
    """
    text = F.col("text")
    kind = (F.when(text == "", F.lit(KIND_BLANK))
            .when(text.endswith(":"), F.lit(KIND_HEADER))
            .otherwise(F.lit(KIND_RATING)))
    return (lines.withColumn("kind", computed_once(kind))
            .withColumn("header_id", F.when(F.col("kind") == KIND_HEADER, header_id(text))))


def with_rating_fields(lines: DataFrame) -> DataFrame:
    """Add ``customer_id, rating, date, malformed_reason`` to classified lines.

    A rating line must split on every comma into exactly three fields whose first two
    are integers (outer white space and a sign allowed). ``malformed_reason`` is null
    for a well-formed rating line, else 'field_count' or 'not_integer'; only
    well-formed rating lines get values, and the date stays text. Each step is computed once
    in a projection of its own: copied into every later use, the steps would grow into
    generated code that is too long for the JVM to compile.
    """
    is_rating = F.col("kind") == KIND_RATING
    # The text before the second comma and the text after the last one: they make up the whole
    # line, but for one comma, only if there are two.
    parts = lines.withColumns({
        "_two": computed_once(F.when(is_rating, F.substring_index("text", ",", 2))),
        "_last": computed_once(F.when(is_rating, F.substring_index("text", ",", -1)))})
    size = F.octet_length("_two") + F.octet_length("_last") + 1
    fields = parts.withColumns({"_three": size == F.octet_length("text"),
                                "_c": computed_once(to_int(F.substring_index("_two", ",", 1))),
                                "_r": computed_once(to_int(F.substring_index("_two", ",", -1)))})
    reason = (F.when(~is_rating, F.lit(None).cast("string"))
              .when(~F.col("_three"), F.lit(REASON_FIELD_COUNT))
              .when(F.col("_c").isNull() | F.col("_r").isNull(), F.lit(REASON_NOT_INTEGER)))
    judged = fields.withColumn("malformed_reason", computed_once(reason))
    ok = is_rating & F.col("malformed_reason").isNull()
    return (judged.withColumn("customer_id", F.when(ok, F.col("_c")))
            .withColumn("rating", F.when(ok, F.col("_r")))
            .withColumn("date", F.when(ok, F.col("_last")))
            .drop("_two", "_last", "_three", "_c", "_r"))


def set_malformed_aside(classified: DataFrame) -> DataFrame:
    """Give malformed rating lines among classified lines a kind of their own, so that they
    are not numbered. The fields of the others are added as :func:`with_rating_fields` does."""
    judged = with_rating_fields(classified)
    kind = F.when(F.col("malformed_reason").isNotNull(), KIND_MALFORMED).otherwise(F.col("kind"))
    return judged.withColumn("kind", kind)


def parse_rating_records(lines: DataFrame) -> DataFrame:
    """Well-formed rating lines: ``file_idx, line_no, customer_id, rating, date``.

    Lines of any other shape give no row.
    """
    parsed = with_rating_fields(classify_lines(with_text(lines)))
    return (parsed.filter((F.col("kind") == KIND_RATING) & F.col("malformed_reason").isNull())
            .select("file_idx", "line_no", "customer_id", "rating", "date"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Rating lines that break the line format: ``file_idx, line_no, line, reason``.

    Invalid dates and out-of-range stars are not malformed; the load judges them. One look at
    a line tells most well-formed ones, so only the few others are taken apart.
    """
    plain = F.coalesce(F.col("line").rlike(PLAIN_RATING), F.lit(False))
    parsed = with_rating_fields(classify_lines(with_text(lines.filter(~plain))))
    return (parsed.filter(F.col("malformed_reason").isNotNull())
            .select("file_idx", "line_no", "line", F.col("malformed_reason").alias("reason")))
