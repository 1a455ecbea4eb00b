"""Personal data in texts: fixed kinds by pattern, further identifiers by bootstrapping.

E-mail addresses, IP addresses, card numbers and phone numbers have a recognisable form and
are the seeds. The words around them become lexical patterns. Patterns and the identifiers
they surround form a graph: a pattern is as reliable as its identifiers are certain, and an
identifier as certain as its patterns are reliable. After a few rounds, identifiers that no
fixed form covers but that reliable patterns surround are personal data as well.

Everything is built from DataFrame functions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.staging import read_table, saved, saved_table

# The possessive and look-behind forms match what the plain patterns would, leftmost first,
# but in time linear in the text's length:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([ -]?[0-9])+ with 13 to 19 digits
#   phone  \+[0-9][ ().0-9-]+[0-9]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
# Kind of the identifiers that only their context gives away.
CONTEXTUAL = "identifier"

_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

# Words that may be identifiers: six characters or more, with a digit or a sign between letters.
IDENTIFIER_SIGN = r"[^\x20\x09-\x0D]*?(?:[0-9]|[\p{L}0-9][_@/-][\p{L}0-9])"
CANDIDATE = rf"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]{{6}})(?={IDENTIFIER_SIGN})[^\x20\x09-\x0D]++"
# Characters read on each side of a candidate for its context.
CONTEXT_CHARS = 60
ROUNDS = 3
# Different seed identifiers a pattern must surround before it counts.
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.9

_SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


def _none() -> Column:
    return F.expr(f"cast(array() as {_SPAN_TYPE})")


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Every match of ``pattern`` with its position: the gaps between matches give the starts."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["end"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        # The text after the last match is a gap without a match.
        spans = F.when(piece["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("end"), _none().alias("spans"))
    return F.aggregate(pieces, empty, add, lambda state: state["spans"])


def fixed_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans of a text, by kind and then position.

    An IP address has parts up to 255, a card number passes the Luhn check and a phone
    number has 9 to 15 digits; a match that fails is dropped and not tried again.
    """
    digits = lambda span: F.length(F.regexp_replace(span["value"], "[^0-9]", ""))
    has_digit = text.rlike("[0-9]")
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL, "email")).otherwise(_none()),
        F.when(
            has_digit, F.filter(_matches(text, IP, "ip"), lambda s: s["value"].rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}\z"))
        ).otherwise(_none()),
        F.when(
            has_digit, F.filter(_matches(text, CARD, "card"), lambda s: F.call_function("luhn_check", F.translate(s["value"], " -", "")))
        ).otherwise(_none()),
        F.when(
            F.contains(text, F.lit("+")), F.filter(_matches(text, PHONE, "phone"), lambda s: digits(s).between(9, 15))
        ).otherwise(_none()),
    )


def _candidates(text: Column) -> Column:
    return F.when(text.rlike("[0-9_@/-]"), _matches(text, CANDIDATE, CONTEXTUAL)).otherwise(_none())


def _context_patterns(text: Column, span: Column) -> Column:
    """Lexical patterns of a span: two words before it, and one word on each side.

    A pattern that lacks a word, at the start or end of a text, is left out.
    """
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS))))
    after = F.lower(F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)))
    last_two = F.regexp_extract(before, r"(\S+\s+\S+)\s*\z", 1)
    last = F.regexp_extract(before, r"(\S+)\s*\z", 1)
    following = F.regexp_extract(after, r"\A\s*(\S+)", 1)
    return F.array_compact(
        F.array(
            F.when(last_two != "", F.concat(F.lit("2:"), F.regexp_replace(last_two, r"\s+", " "))),
            F.when((last != "") & (following != ""), F.concat(F.lit("1:"), last, F.lit(" _ "), following)),
        )
    )


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_hash"), F.length(text).alias("n_chars")]


def contextual_identifiers(surroundings: DataFrame) -> DataFrame:
    """Identifiers that reliable patterns surround: ``value`` (string).

    ``surroundings`` has one row per identifier and pattern: ``value``, ``pattern`` and
    ``seed`` (whether a fixed form covers it). A pattern counts once it surrounds at least
    ``MIN_SEEDS`` different seeds; its reliability is the mean certainty of its identifiers.
    """
    edges = saved(surroundings.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    supported = edges.where("seed").groupBy("pattern").count().where(F.col("count") >= MIN_SEEDS).select("pattern")
    edges = saved(edges.join(supported, "pattern"))
    certainty = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("certainty"))
    for _ in range(ROUNDS):
        patterns = edges.join(certainty, "value").groupBy("pattern").agg(F.avg("certainty").alias("reliability"))
        # Independent patterns add up: 1 - product of (1 - reliability).
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("reliability"), F.lit(1e-9)))))
        certainty = saved(
            edges.join(patterns, "pattern")
            .groupBy("value")
            .agg(F.when(F.max("seed"), F.lit(1.0)).otherwise(1 - doubt).alias("certainty"), F.max("seed").alias("seed"))
        )
    return certainty.where(~F.col("seed") & (F.col("certainty") >= MIN_CONFIDENCE)).select("value")


def find_personal_data(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of every text, and the contextual spans alone by text.

    The first table has ``doc_id``, ``fixed`` and ``contextual`` (arrays of kind, start,
    end, value), one row per input row; a null text has none. The second has ``text_hash``,
    ``n_chars`` and ``contextual`` for the texts that have such spans.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", fixed_spans(F.col("text")).alias("fixed"), _candidates(F.col("text")).alias("candidates")
    )
    inside = lambda c: F.exists("fixed", lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"]))
    described = F.transform(
        "candidates",
        lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value"), inside(c).alias("seed"),
            _context_patterns(F.col("text"), c).alias("patterns"),
        ),
    )
    seeds = F.transform(
        "fixed",
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.lit(True).alias("seed"),
            _context_patterns(F.col("text"), s).alias("patterns"),
        ),
    )
    rows = saved(
        scanned.select(
            "doc_id", *_text_key(F.col("text")), "fixed",
            F.concat(seeds, F.filter(described, lambda c: ~c["seed"])).alias("identifiers"),
        )
    )
    each = rows.where(F.size("identifiers") > 0).select("text_hash", "n_chars", F.explode("identifiers").alias("i"))
    unseen = contextual_identifiers(each.select("i.value", "i.seed", F.explode("i.patterns").alias("pattern")))
    span = F.struct(F.lit(CONTEXTUAL).alias("kind"), "i.start", "i.end", "i.value")
    by_text = saved_table(
        each.where(~F.col("i.seed"))
        .withColumn("value", F.col("i.value"))
        .join(unseen, "value")
        .select("text_hash", "n_chars", span.alias("span"))
        .distinct()
        .groupBy("text_hash", "n_chars")
        .agg(F.array_sort(F.collect_list("span")).alias("contextual"))
    )
    found = rows.drop("identifiers").join(by_text, ["text_hash", "n_chars"], "left")
    return found.select("doc_id", "fixed", F.coalesce("contextual", _none()).alias("contextual")), by_text


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<email>``.

    All rows and columns stay; ``n_chars``, where there is one, is the new text's length.
    Overlapping spans are replaced together by the first one's kind.
    """
    _, by_text = find_personal_data(docs)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "text", *[c.alias(f"key_{i}") for i, c in enumerate(_text_key(text))])
    extra = by_text.select(F.col("text_hash").alias("key_0"), F.col("n_chars").alias("key_1"), "contextual")
    joined = keyed.join(extra, ["key_0", "key_1"], "left")
    by_place = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(b["end"] - a["end"])
    spans = F.array_sort(F.concat(fixed_spans(text), F.coalesce("contextual", _none())), by_place)

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["end"] + 1, F.greatest(span["start"] - state["end"], F.lit(0)))
        mark = F.when(span["start"] >= state["end"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), F.concat(state["out"], gap, mark).alias("out"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["end"] + 1, F.length("text")))
    cleaned = joined.withColumn("spans", spans).select(
        "row", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.aggregate("spans", start, replace, rest)).alias("cleaned")
    )
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("bigint")}
    return cleaned.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans as ``kind:start:end``."""
    found, _ = find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"),
        _listed(F.concat("fixed", "contextual")).alias("spans"),
    )
