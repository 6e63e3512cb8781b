"""Personal identifiers in text: known formats, and unseen ones learned from their contexts.

Emails, IP addresses, card and phone numbers are found by format. They seed a bootstrap: the
two words before a known identifier are a pattern, and every identifier-like token that
follows the same words is an instance of it. Patterns and instances form a graph whose scores
are passed back and forth; tokens that follow well-scored patterns become identifiers too,
although no format describes them. All steps are column expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import KEY, keyed, stored

#: A local part is matched only from its first character, or right after the match before it.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Whole tokens that may be identifiers of an unknown kind: at least six characters from the first
#: digit on, after letters of any number.
CANDIDATE = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]{5,}+"
KINDS = ("email", "ip", "card", "phone")
OTHER = "identifier"
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def occurrences(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches with their code point positions, end exclusive.

    The texts between matches and the matches themselves give every position by their lengths.
    """
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap")
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    return F.aggregate(zipped, begin, add, lambda state: state["found"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def small_parts(value: Column) -> Column:
    """Whether all four parts of an address are at most 255."""
    return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")


def passes_luhn(value: Column) -> Column:
    """Whether the digits have a card number's length and check digit."""
    figures = F.split(F.reverse(digits(value)), "")
    doubled = F.transform(figures, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return F.length(digits(value)).between(16, 19) & (total % 10 == 0)


def known_spans(text: Column) -> Column:
    """Identifiers of the known formats, by kind and then by start."""
    none = F.array().cast(f"array<{SPAN}>")
    found = lambda sign, pattern, kind: F.when(sign, occurrences(text, pattern, kind)).otherwise(none)
    digit_runs = text.rlike(r"[0-9][ -]?[0-9]")
    return F.concat(
        found(text.contains("@"), EMAIL, "email"),
        F.filter(found(text.rlike(r"[0-9]\.[0-9]"), IP, "ip"), lambda s: small_parts(s["value"])),
        F.filter(found(digit_runs, CARD, "card"), lambda s: passes_luhn(s["value"])),
        F.filter(found(text.contains("+"), PHONE, "phone"), lambda s: F.length(digits(s["value"])).between(8, 15)),
    )


def context(text: Column, start: Column) -> Column:
    """The two words right before a position, lower-cased; empty where there are none.

    They are read backwards. Only where they may reach beyond the nearest characters is more of the text read.
    """
    backwards = lambda length: F.reverse(F.substring(text, F.greatest(start - length + 1, F.lit(1)), F.least(start, length)))
    words = lambda left: F.regexp_extract(left, r"^(\s*+[^\s0-9]++\s++[^\s0-9]++)", 1)
    found = words(backwards(start))
    for length in (4096, 64):
        near = backwards(F.lit(length))
        found = F.when((start > length) & near.rlike(r"^\s*+[^\s0-9]*+\s*+[^\s0-9]*+\z"), found).otherwise(words(near))
    return F.lower(F.reverse(found))


def learn(instances: DataFrame, rounds: int, support: int, confidence: float) -> DataFrame:
    """Patterns worth trusting, from ``(pattern, value, seed)`` rows.

    A value scores 1 if it is a known identifier, else as its best pattern. A pattern scores
    the mean of its distinct values, and counts once ``support`` of them are identifiers.
    """
    edges = stored(instances.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "patterns")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.sum("score").alias("weight"))
        patterns = stored(patterns.where((F.col("trust") >= confidence) & (F.col("weight") >= support)), "patterns")
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("trust"))
        score = F.greatest(F.col("seed").cast("double"), F.coalesce("trust", F.lit(0.0)))
        scored = edges.join(values, "value", "left").select("pattern", "value", "seed", score.alias("score"))
    return patterns.select("pattern")


def find_identifiers(documents: DataFrame, rounds: int = 3, support: int = 3, confidence: float = 0.5) -> DataFrame:
    """``(doc_id, known, learned)``: spans of every document by format, and those learned from contexts.

    Spans hold a kind, a start and an end in code points, and the text between. Null and
    empty texts have none; repeated rows are kept; an empty table gives an empty result; other
    columns are not read. A learned span never overlaps one of a known format.
    """
    text = F.coalesce("text", F.lit(""))
    with_context = lambda spans: F.transform(spans, lambda s: s.withField("pattern", context(F.col("text"), s["start"])))
    unknown = F.when(F.col("text").rlike("[0-9]"), occurrences(F.col("text"), CANDIDATE, OTHER)).otherwise(F.array().cast(f"array<{SPAN}>"))
    free = lambda s: (F.length(digits(s["value"])) >= 4) & ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("known", known_spans(F.col("text")))
    rows = rows.withColumn("unknown", F.filter(unknown, free))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", with_context(F.col("known")).alias("known"), with_context(F.col("unknown")).alias("unknown")), "identifiers")

    seeds = rows.select(F.explode("known").alias("s")).select("s.pattern", "s.value", F.lit(1).alias("seed"))
    candidates = rows.select("row", F.explode("unknown").alias("s")).select("row", "s.*")
    trusted = learn(seeds.unionByName(candidates.select("pattern", "value", F.lit(0).alias("seed"))), rounds, support, confidence)
    accepted = candidates.join(trusted, "pattern").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("learned")
    )
    plain = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return rows.join(accepted, "row", "left").select("doc_id", plain.alias("known"), F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned"))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        kept = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] < state["at"], state["out"]).otherwise(kept).alias("out")
        )

    return F.aggregate(by_start, begin, cut, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def redact(documents: DataFrame) -> DataFrame:
    """All documents, with each identifier in their texts replaced by its kind in brackets.

    Null texts stay null. A column ``n_chars`` follows the new text. Rows may repeat a doc_id
    with other texts, or have none: each is cut only where its own text holds the identifier.
    """
    rows = keyed(documents)
    learned = find_identifiers(rows.select(F.col(KEY).alias("doc_id"), "text")).select(F.col("doc_id").alias(KEY), F.explode("learned").alias("span"))
    learned = learned.distinct().groupBy(KEY).agg(F.collect_list("span").alias("_learned"))
    joined = rows.join(stored(learned, "identifiers"), KEY, "left")
    held = F.filter("_learned", lambda s: F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]) == s["value"])
    spans = F.concat(known_spans(F.col("text")), F.coalesce(held, F.array().cast(f"array<{SPAN}>")))
    clean = joined.withColumn("_spans", spans)
    text = F.when(F.size("_spans") > 0, redacted(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    clean = clean.withColumn("text", text)
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))
    return clean.select(documents.columns)
