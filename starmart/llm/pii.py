"""Personal data by fixed patterns, and by contexts learned from what they find.

Emails, IP addresses, card and phone numbers in their usual forms are found by pattern. They are
the seeds of a bootstrap: the two words before a seed are a lexical pattern, and the same words
before another identifier suggest that it is of the same kind. Patterns and identifiers form a
graph that is scored in turns: a pattern by the share of its identifiers known to be of a kind,
an identifier by the mean of its patterns. Identifiers with a high score in the end are reported
beside the seeds, although no fixed pattern describes them.

Everything is DataFrame expressions: the texts are scanned once, and only what the patterns find
goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.llm.tables import staged

# Order of the kinds among spans with the same start.
KINDS = ("email", "ip", "card", "phone")
# A match starts where the last one ended or where its first run of characters does, so that a
# long run is read once. The possessive quantifiers never give back what they took.
_START = r"(?:\G|(?<![%s]))[%s]++"
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": _START.replace("%s", _LOCAL) + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _START.replace("%s", "0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with a digit or an at sign: anything that may be an identifier.
IDENTIFIER = "identifier"
_IDENTIFIER = r"(?<![^\s])[^\s0-9@]*+[0-9@][^\s]*+"
# Characters before a match that are searched for its context of two words.
CONTEXT_CHARS = 64

ROUNDS = 3
# Distinct identifiers of a kind that a pattern must have been seen with.
MIN_SUPPORT = 5
MIN_SCORE = 0.8


def _luhn(digits: Column) -> Column:
    """Whether a string of at most 20 digits passes the Luhn check."""
    plain = F.rpad(F.reverse(digits), 20, "0")
    doubled = F.translate(plain, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else plain, i + 1, 1).cast("int") for i in range(20)),
                F.lit(0))
    return total % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    """The checks a match must pass beside its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _end(text: Column) -> Column:
    """As much of the end of a text as is searched for a context."""
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches in order: ``kind``, ``value``, how many characters lie between it and the
    match before, and the end of these as ``between``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.when(F.size(values) > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
    return F.transform(
        F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda m: m["value"].isNotNull()),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["value"].alias("value"),
                           F.length(m["gap"]).alias("gap"),
                           _end(m["gap"]).alias("between")))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored matches of all patterns: ``row, doc_id, kind, value, start, end, before``.

    ``row`` tells apart rows that share an id. A row without matches has one line of nulls.
    Positions count code points, the end exclusive. ``before`` is the end of the text before the
    match, null where it lies deep in a long word and so has no context.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    every = F.concat(*(_matches(body, k, p) for k, p in PATTERNS.items()),
                     _matches(body, IDENTIFIER, _IDENTIFIER))
    found = staged(docs.select(F.monotonically_increasing_id().alias("row"),
                               F.col(doc_id).alias("doc_id"), every.alias("found")), "matches")
    in_text = Window.partitionBy("row", "kind").orderBy("at")
    length = F.length("value")
    return (found.select("row", "doc_id", F.posexplode_outer("found").alias("at", "m"))
            .select("row", "doc_id", "at", "m.*")
            .withColumns({"end": F.sum(F.col("gap") + length).over(in_text),
                          "before": _before_word(in_text)})
            .withColumn("start", F.col("end") - length)
            .select("row", "doc_id", "kind", "value", "start", "end", _before_match().alias("before")))


def _before_word(in_text: WindowSpec) -> Column:
    """The end of the text before an identifier. Identifiers are whole words, so the two words
    before one reach back over two others at most."""
    def earlier(name: str, by: int) -> Column:
        return F.lag(_end(F.col(name)), by, "").over(in_text)

    return F.when(F.col("kind") == IDENTIFIER, _end(F.concat(
        earlier("value", 2), earlier("between", 1), earlier("value", 1), F.col("between"))))


def _before_match() -> Column:
    """The end of the text before any match. Every match starts in a word that is an identifier:
    what is before that word, and the word up to the match."""
    is_word = F.col("kind") == IDENTIFIER
    so_far = (Window.partitionBy("row").orderBy("start", F.when(is_word, 0).otherwise(1))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    word = F.last(F.when(is_word, F.struct("start", "before", F.substring("value", 1, CONTEXT_CHARS)
                                           .alias("head"))), ignorenulls=True).over(so_far)
    inside = (F.col("start") - word["start"]).cast("int")
    return F.when(inside <= CONTEXT_CHARS,
                  _end(F.concat(word["before"], F.substring(word["head"], F.lit(1), inside))))


def _trimmed(found: DataFrame) -> DataFrame:
    """Identifiers without the punctuation around them."""
    lead = F.length(F.regexp_extract("value", r"^[^\p{L}\p{N}+]*", 0))
    core = F.regexp_replace(F.regexp_replace("value", r"^[^\p{L}\p{N}+]+", ""), r"[^\p{L}\p{N}]+$", "")
    is_identifier = F.col("kind") == IDENTIFIER
    start = F.when(is_identifier, F.col("start") + lead).otherwise(F.col("start"))
    value = F.when(is_identifier, core).otherwise(F.col("value"))
    return (found.withColumns({"start": start, "value": value})
            .withColumn("end", F.when(is_identifier, F.col("start") + F.length("value"))
                        .otherwise(F.col("end"))))


def _apart_from_seeds(found: DataFrame) -> DataFrame:
    """Take the kind from identifiers that overlap a seed or are too short to tell anything."""
    is_seed = F.col("kind") != IDENTIFIER
    seed_first, past = F.when(is_seed, 0).otherwise(1), (Window.unboundedPreceding, -1)
    forwards = Window.partitionBy("row").orderBy("start", seed_first).rowsBetween(*past)
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc(seed_first)).rowsBetween(*past)
    last_end = F.coalesce(F.max(F.when(is_seed, F.col("end"))).over(forwards), F.lit(0))
    next_start = F.coalesce(F.min(F.when(is_seed, F.col("start"))).over(backwards), F.col("end"))
    apart = ((F.length("value") > 3) & (last_end <= F.col("start")) & (next_start >= F.col("end")))
    return found.withColumn("_apart", apart).withColumn(
        "kind", F.when(is_seed | F.col("_apart"), F.col("kind"))).drop("_apart")


def _context(before: Column) -> Column:
    """The last two words before a match, in lower case; null when there are fewer."""
    words = F.regexp_extract(F.lower(before), r"(?:^|\s)([^\s]++\s++[^\s]++)\s*+$", 1)
    return F.when(words != "", F.regexp_replace(words, r"\s+", " "))


def score_identifiers(found: DataFrame, rounds: int = ROUNDS, min_support: int = MIN_SUPPORT
                      ) -> DataFrame:
    """``value, kind, score`` of identifiers that are no seeds, for the kinds their contexts
    suggest. ``found`` has ``kind, value, context``; repeats of a pair count once."""
    edges = staged(found.filter("context is not null").select("context", "value", "kind").distinct(),
                   "pii-graph")
    known = edges.filter(F.col("kind") != IDENTIFIER).select(
        "context", "value", "kind", F.lit(1.0).alias("score"))
    open_ = edges.filter(F.col("kind") == IDENTIFIER).select("context", "value")
    sizes = edges.groupBy("context").agg(F.count_distinct("value").alias("n"))
    learned = None
    for _ in range(rounds):
        judged = known if learned is None else known.unionByName(
            open_.join(learned, "value").select("context", "value", "kind", "score"))
        patterns = staged(
            judged.groupBy("context", "kind")
            .agg(F.sum("score").alias("support")).filter(F.col("support") >= min_support)
            .join(sizes, "context")
            .select("context", "kind", (F.col("support") / (F.col("n") + 1)).alias("pattern_score")),
            "pii-patterns")
        contexts = open_.groupBy("value").agg(F.count(F.lit(1)).alias("contexts"))
        learned = staged(open_.join(patterns, "context").groupBy("value", "kind")
                         .agg(F.sum("pattern_score").alias("total")).join(contexts, "value")
                         .select("value", "kind", (F.col("total") / F.col("contexts")).alias("score")),
                         "pii-identifiers")
    return learned


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       min_score: float = MIN_SCORE) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id, seeds, learned``, both arrays of
    ``start, rank, end, kind`` in order (``rank``: the kind's place in ``KINDS``).

    Null and empty texts have none. Repeated rows each get their own.
    """
    found = scan(docs, doc_id, text)
    valid = F.coalesce(*(F.when(F.col("kind") == k, _passes(k, F.col("value"))) for k in KINDS),
                       F.lit(True))
    # A row whose matches all fail still counts: it keeps a line without a kind.
    checked = found.withColumn("kind", F.when(valid, F.col("kind")))
    spans = staged(_apart_from_seeds(_trimmed(checked))
                   .withColumn("context", _context(F.col("before"))).drop("before"), "pii-spans")
    best = (score_identifiers(spans.filter("kind is not null")).filter(F.col("score") >= min_score)
            .groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("learned_kind")))
    ranks = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))

    def listed(kind: Column, here: Column) -> Column:
        span = F.struct(F.col("start").cast("long").alias("start"), ranks[kind].alias("rank"),
                        F.col("end").cast("long").alias("end"), kind.alias("kind"))
        return F.array_sort(F.collect_list(F.when(here, span)))

    is_identifier = F.col("kind") == IDENTIFIER
    known = spans.filter(F.coalesce(~is_identifier, F.lit(True))).withColumn(
        "learned_kind", F.lit(None).cast("string"))
    new = spans.filter(is_identifier).join(best, "value", "left")
    return (known.unionByName(new).groupBy("row", "doc_id")
            .agg(listed(F.col("kind"), F.col("kind").isin(*KINDS)).alias("seeds"),
                 listed(F.col("learned_kind"), F.col("learned_kind").isNotNull()).alias("learned"))
            .drop("row"))
