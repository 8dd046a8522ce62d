"""Answers to request files: for every customer listed below a movie's header, a predicted star.

An answer file has the same lines as its request file: the headers as they are, and in place of each
request its prediction with one decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lines import KIND_HEADER, KIND_RATING, classify_lines, with_text
from starmart.operators.positioning import position_lines
from starmart.plans.approx import predict


def parse_requests(lines: DataFrame) -> DataFrame:
    """``file_idx, line_no, kind, text, movie_id, customer_id`` of request lines: headers
    ``<movie_id>:`` and, below them, ``<customer_id>,<date>``."""
    placed = position_lines(classify_lines(with_text(lines)), ["text"])
    customer = F.regexp_extract("text", "^([0-9]+)", 1).try_cast("int")
    return placed.select("file_idx", "line_no", "kind", "text", "movie_id",
                         F.when(F.col("kind") == KIND_RATING, customer).alias("customer_id"))


def answer_requests(requests: DataFrame, biases: DataFrame) -> DataFrame:
    """The lines of stored ``requests`` with a ``prediction`` for each request (null for headers).

    Each pair of customer and movie is predicted once, however often it is asked for."""
    pairs = requests.filter(F.col("kind") == KIND_RATING).select("customer_id", "movie_id").distinct()
    return requests.join(predict(biases, pairs), ["customer_id", "movie_id"], "left")


def write_answers(answers: DataFrame, path: str) -> None:
    """One text file for each request file, in folders ``file_idx=...``, line for line."""
    line = F.when(F.col("kind") == KIND_HEADER, F.col("text")).otherwise(F.format_string("%.1f", "prediction"))
    (answers.select("file_idx", "line_no", line.alias("value")).repartition("file_idx")
     .sortWithinPartitions("file_idx", "line_no").drop("line_no")
     .write.partitionBy("file_idx").text(path))
