"""Personal data: fixed patterns, and identifiers found by the words before them.

The fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  These serve as seeds: the two words before a seed, or three where the
last is a common word, form a lexical pattern.  Patterns and the tokens with digits
that they precede make up a graph on which scores pass back and forth: a pattern is
worth the share of its tokens that are known to be personal, a token the best of
its patterns.  Tokens that end with a high score are reported as well, such as
customer numbers in a format no fixed pattern covers.  Everything runs as column expressions inside Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.spot_signatures import ANCHORS
from kerbside.llm.tables import free_name, read_table
from kerbside.session import materialize

KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "id"
#: Possessive, so that a match never steps back and long runs take linear time.
#: A match may begin inside a run of its characters only where the last one ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Whole tokens that hold a digit, with their inner punctuation, and groups of digits that follow after a blank.
TOKEN = (r"(?<![\p{L}0-9])(?<![\p{L}0-9][./_-])(?=\p{L}*+(?:[./_-]\p{L}++)*+[./_-]?[0-9])[\p{L}0-9]++(?:[./_-][\p{L}0-9]++)*+"
         r"(?:(?<=[0-9])\x20[0-9]++(?:[./_-][0-9]++)*+(?!\p{L}))*+")
#: The last words before a match, up to three, whatever punctuation follows them.
BEFORE = r"(?:(?:(\p{L}+)[^\p{L}]+)?(\p{L}+)[^\p{L}]+)?(\p{L}+)[^\p{L}]*$"
BEFORE_CHARS = 60
#: Letters and digits that a token needs to be a candidate: shorter ones mean different things in different texts.
LEAST_SIZE = 6
#: Different seeds that must support a pattern, the score that accepts, and the steps in which scores are kept.
LEAST_SEEDS = 5
ACCEPT = 0.8
STEPS = 1000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is personal data."""
    size = F.length(_digits(match))
    if kind == DISCOVERED:
        return F.lit(False)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return size.between(12, 19) & F.call_function("luhn_check", _digits(match))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(texts: DataFrame, kind: str) -> DataFrame:
    """Every match of one pattern with its place, and the text just before it."""
    pattern = TOKEN if kind == DISCOVERED else PATTERNS[kind]
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))
    along = Window.partitionBy("doc_id", "text_hash").orderBy("number")
    return (texts.where(F.col("text").rlike(pattern))
            .select("doc_id", "text_hash", F.posexplode(parts).alias("number", "part")).where("part.match is not null")
            .select("doc_id", "text_hash", "number", F.length("part.gap").alias("gap"),
                    F.right("part.gap", F.lit(BEFORE_CHARS)).alias("before"), "part.match")
            .dropDuplicates(["doc_id", "text_hash", "number"])
            .withColumn("stop", F.sum(F.col("gap") + F.length("match")).over(along).cast("int"))
            .select("doc_id", "text_hash", F.lit(kind).alias("kind"), (F.col("stop") - F.length("match")).alias("start"), "stop",
                    F.col("match").alias("value"), "before", is_valid(kind, F.col("match")).alias("valid")))


def _hashed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))


def _discovered(found: DataFrame) -> DataFrame:
    """Values of candidates that the contexts of known personal data lead to.

    Scores only rise, and in steps, so the rounds end when none rises any more.
    """
    first, second, last = (F.regexp_extract(F.lower("before"), BEFORE, i) for i in (1, 2, 3))
    pattern = F.concat_ws(" ", F.when(last.isin(*sorted(ANCHORS)), first), second, last)
    edges = materialize(found.where(last != "").select(pattern.alias("pattern"), "value", "valid").distinct(), "contexts")
    known = F.col("valid").cast("double")
    scored, before, after = edges.withColumn("score", known), None, (0, 0)
    while after != before:
        patterns = (scored.groupBy("pattern").agg(F.avg("score").alias("worth"), F.sum("score").alias("support"))
                    .where(F.col("support") >= LEAST_SEEDS).select("pattern", "worth"))
        values = edges.where("not valid").join(patterns, "pattern").groupBy("value").agg((F.floor(F.max("worth") * STEPS) / STEPS).alias("best"))
        accepted = materialize(values.where(F.col("best") >= ACCEPT), "identifiers")
        before, after = after, tuple(accepted.agg(F.count("*"), F.coalesce(F.sum((F.col("best") * STEPS).cast("long")), F.lit(0))).first())
        scored = edges.join(accepted, "value", "left").withColumn("score", F.greatest(known, F.coalesce("best", F.lit(0.0))))
    return accepted.select("value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data, one row each, for every different text of an id.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``kind``,
    ``start``, ``stop`` (exclusive, in code points) and ``value``.  Null and
    empty texts have none; a repeated row's spans come once; null ids are kept;
    an empty table gives no rows.
    """
    texts = _hashed(docs)
    found = reduce(DataFrame.unionByName, [_matches(texts, kind) for kind in (*KINDS, DISCOVERED)])
    size = F.length(F.regexp_replace("value", r"[^\p{L}0-9]", ""))
    found = found.where(F.col("valid") | ((F.col("kind") == DISCOVERED) & (size >= LEAST_SIZE)))
    along = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("valid"), "kind")
    reach = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    free = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (F.coalesce(F.lead("start").over(along), F.col("stop")) >= F.col("stop"))
    found = materialize(found.withColumn("free", free).where("valid or free").drop("free"), "personal-data")
    more = found.where("not valid").join(_discovered(found), "value", "left_semi").withColumn("kind", F.lit(DISCOVERED))
    columns = ["doc_id", "text_hash", "kind", "start", "stop", "value"]
    return found.where("valid").select(columns).unionByName(more.select(columns))


def _mask(kind: str, personal: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
    """Joins the text before a match with the match, or with its kind if that is personal data."""
    return lambda gap, match: F.concat(gap, F.when(match.isNull(), "").when(personal(match), f"<{kind}>").otherwise(match))


def _replaced(docs: DataFrame, pattern: str, mask: Callable[[Column, Column], Column]) -> DataFrame:
    parts = F.zip_with(F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), mask)
    return docs.withColumn("text", F.when(F.col("text").rlike(pattern), F.array_join(parts, "")).otherwise(F.col("text")))


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets; other columns stay.

    Where the table has ``n_chars``, it follows the new text.  Null texts stay
    null.
    """
    found = find_personal_data(docs).where(F.col("kind") == DISCOVERED)
    names = [free_name(docs, "found_id"), free_name(docs, "found_hash"), free_name(docs, "found_values")]
    listed = materialize(found.groupBy("doc_id", "text_hash").agg(F.collect_set("value").alias("values")).toDF(*names), "identifiers")
    some = not listed.isEmpty()
    if some:
        same = F.col("doc_id").eqNullSafe(F.col(names[0])) & (F.xxhash64("text") == F.col(names[1]))
        docs = docs.join(listed, same, "left")
    for kind in KINDS:
        docs = _replaced(docs, PATTERNS[kind], _mask(kind, lambda match, kind=kind: is_valid(kind, match)))
    if some:
        docs = _replaced(docs, TOKEN, _mask(DISCOVERED, lambda match: F.array_contains(names[2], match))).drop(*names)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    docs = read_table(spark, base_dir, "documents")
    order = F.array(*map(F.lit, (*KINDS, DISCOVERED)))
    spans = (find_personal_data(docs).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.array_position(order, F.col("kind")).alias("rank"), "stop", "kind"))).alias("found")))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    keys = _hashed(docs).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    return (keys.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
            .withColumn("found", F.coalesce("found", F.array().cast(spans.schema["found"].dataType)))
            .select(F.col("id").alias("doc_id"), *map(count, KINDS),
                    F.sha2(listed(F.filter("found", lambda s: s["kind"] != DISCOVERED)), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans"), count(DISCOVERED)))
