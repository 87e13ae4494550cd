"""Personal data: finding it, and the terms that give it away."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.operators.materialize import settle

# Each kind's pattern. Runs are matched whole, from their first character or from the end of the match
# before, so that a long run of letters or digits is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
# Characters on either side of personal data that count as its surroundings.
CONTEXT_CHARS = 80
TERM = r"\p{L}[\p{L}'-]{2,}"
# Addresses are matched whole, so that their parts aren't terms.
TERM_OR_EMAIL = f"{PATTERNS['email']}|{TERM}"
# Share of a value's information that a term must carry to be generalised, and to be removed.
GENERALISE_AT, REMOVE_AT = 0.6, 0.9
# The most frequent terms that every task knows, to leave them out early where they can't matter. Others are left out later.
COMMON_TERMS = 50_000
# Revealing terms that every task may know. Where there are more, texts and terms are joined by a shuffle.
KNOWN_TERMS = 1_000_000


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _pieces() -> Column:
    """For each kind found in ``text``, its matches and the gaps between them; null for the others."""
    pieces = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        found = F.regexp_extract_all("text", F.lit(pattern), 0)
        parts = F.zip_with(found, F.split("text", pattern, -1), lambda value, gap: F.struct(
            value.alias("value"), F.length(gap).alias("gap"), F.left(gap, F.lit(CONTEXT_CHARS)).alias("head"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("tail")))
        some = F.when(F.exists(found, partial(_valid, kind)), parts)
        pieces.append(F.struct(F.lit(number).alias("kind_no"), some.alias("parts")))
    return F.filter(F.array(*pieces), lambda p: p["parts"].isNotNull())


def _occurrences(rows: DataFrame) -> DataFrame:
    """Valid matches in rows ``row, pieces``: ``row, kind_no, value, start, end``, and the text ``before`` and ``after``.

    A text splits at its matches into gaps, and matches begin where the lengths
    of all earlier gaps and matches end.
    """
    found = rows.select("row", F.explode("pieces").alias("found")).select("row", "found.*").dropDuplicates(["row", "kind_no"])
    spread = found.select("row", "kind_no", F.posexplode("parts").alias("nth", "part")).select(
        "row", "kind_no", "nth", "part.*")
    order = Window.partitionBy("row", "kind_no").orderBy("nth")
    size = F.coalesce(F.length("value"), F.lit(0))
    placed = spread.select(
        "row", "kind_no", "value", F.col("tail").alias("before"), F.lead("head").over(order).alias("after"),
        (F.sum(F.col("gap") + size).over(order)).alias("end")).where("value is not null")
    valid = F.lit(False)
    for number, kind in enumerate(KINDS):
        valid = F.when(F.col("kind_no") == number, _valid(kind, F.col("value"))).otherwise(valid)
    return placed.where(valid).withColumn("start", F.col("end") - F.length("value"))


def _terms_nearby(found: DataFrame) -> DataFrame:
    """Terms around each occurrence with their places in the text."""
    def words(text: Column, begin: Column, cut_first: bool) -> Column:
        tokens = F.split(text, r"[\x20\x09-\x0D]", -1)
        whole = F.transform(tokens, lambda token, i: F.struct(
            token.alias("token"), (begin + F.aggregate(
                F.slice(tokens, F.lit(1), i), F.lit(0).cast("long"), lambda n, t: n + F.length(t) + 1)).alias("at")))
        # A token at the far end may be a part of a word.
        if cut_first:
            return F.when(F.length(text) < CONTEXT_CHARS, whole).otherwise(F.slice(whole, F.lit(2), F.size(whole)))
        return F.when(F.length(text) < CONTEXT_CHARS, whole).otherwise(F.slice(whole, F.lit(1), F.size(whole) - 1))

    before = words(F.col("before"), F.col("start") - F.length("before"), True)
    after = words(F.coalesce("after", F.lit("")), F.col("end"), False)
    term = F.regexp_extract("word.token", TERM, 0)
    begin = F.col("word.at") + F.instr("word.token", F.regexp_extract("word.token", TERM, 0)) - 1
    return found.select(
        "row", F.concat_ws(":", "kind_no", F.lower("value")).alias("entity"), F.xxhash64("before", "after").alias("passage"),
        F.explode(F.concat(before, after)).alias("word")).select(
        "row", "entity", "passage", F.lower(term).alias("term"), begin.alias("start"), (begin + F.length(term)).alias("end"),
    ).where("term != ''")


def _terms_of(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``term``: every different term of each text, in lower case."""
    found = F.regexp_extract_all("text", F.lit(TERM_OR_EMAIL), 0)
    lowered = F.array_distinct(F.transform(F.array_distinct(found), F.lower))
    return rows.select(*columns, F.explode(lowered).alias("term")).where(~F.contains("term", F.lit("@")))


def _term_places(rows: DataFrame) -> DataFrame:
    """``row, term, start, end`` of every term in the texts, but not of those within addresses."""
    parts = F.zip_with(F.regexp_extract_all("text", F.lit(TERM_OR_EMAIL), 0), F.split("text", TERM_OR_EMAIL, -1),
                       lambda token, gap: F.struct(token.alias("token"), F.length(gap).alias("gap")))
    order = Window.partitionBy("row").orderBy("nth")
    size = F.coalesce(F.length("token"), F.lit(0))
    return rows.select("row", F.posexplode(parts).alias("nth", "part")).select("row", "nth", "part.*").select(
        "row", F.lower("token").alias("term"), F.sum(F.col("gap") + size).over(order).alias("end"), size.alias("size"),
    ).where("term is not null and not contains(term, '@')").select("row", "term", (F.col("end") - F.col("size")).alias("start"), "end")


def revealing_terms(rows: DataFrame, found: DataFrame, holders: DataFrame) -> DataFrame:
    """Every occurrence, in any text, of terms that reveal a value: ``row, start, end, share``.

    Over the whole corpus, a term's pointwise mutual information with a value is
    set against the value's own information. ``share`` is the part of it that a
    reader learns from the term alone. A term counts if it is anywhere in two
    texts or more in which the value has different surroundings, or if it stands
    near the value in two different passages, so copies prove nothing. ``holders``
    has ``row, text`` of the texts with values, so no others are moved to meet the values.
    """
    near, _ = settle(_terms_nearby(found))
    close = near.groupBy("entity", "term").agg(
        F.count_distinct("row").alias("together"), F.count_distinct("passage").alias("passages")).where("passages > 1")
    values, _ = settle(found.groupBy("row", F.concat_ws(":", "kind_no", F.lower("value")).alias("entity")).agg(
        F.min(F.xxhash64("before", "after")).alias("passage")))
    entities, _ = settle(values.groupBy("entity").agg(
        F.count("*").alias("rows_of"), (F.min("passage") != F.max("passage")).alias("recurs")))
    total, (count,) = settle(rows.agg(F.count("*").alias("total")), F.max("total"))
    # Each task sends a term once, with the number of its texts.
    frequency, _ = settle(_terms_of(rows).groupBy("term").agg(F.count("*").alias("rows_with")))
    # A term in more texts than this can't carry enough of a value's information, however often they meet.
    most_rows = F.pow(F.lit(float(count)), 1 - GENERALISE_AT) * F.pow("value.rows_of", GENERALISE_AT) * (1 + 1e-9)
    common, _ = settle(frequency.orderBy(F.desc("rows_with"), "term").limit(COMMON_TERMS))
    # Only values in different surroundings can have terms in common with them, which leaves out most texts.
    recurring = values.join(entities.where("recurs"), "entity").groupBy("row").agg(
        F.collect_list(F.struct("entity", "passage", "rows_of")).alias("values"))
    sharing = holders.join(recurring, "row").dropDuplicates(["row"])
    shared = _terms_of(sharing, "values").join(F.broadcast(common), "term", "left").select(
        "term", "rows_with", F.explode("values").alias("value")).where(
        F.col("rows_with").isNull() | (F.col("rows_with") <= most_rows)).groupBy("value.entity", "term").agg(
        F.count("*").alias("together"), F.min("value.passage").alias("least"), F.max("value.passage").alias("most")).where("least != most")
    pairs, _ = settle(close.drop("passages").union(shared.drop("least", "most")).groupBy("entity", "term").agg(
        F.max("together").alias("together")))
    information = F.log2(F.col("total") / F.col("rows_of"))
    mutual = F.log2(F.col("together") * F.col("total") / (F.col("rows_of") * F.greatest("rows_with", "together")))
    telling, (found_terms,) = settle(
        pairs.join(frequency, "term").join(entities, "entity").join(total, F.lit(True))  # one row
        .where("rows_of < total").select("term", (mutual / information).alias("share"))
        .where(F.col("share") >= GENERALISE_AT).groupBy("term").agg(F.max("share").alias("share")), F.count("*"))
    if found_terms <= KNOWN_TERMS:
        telling = F.broadcast(telling)
    # Most terms of a text are common ones that reveal nothing, and stay in their task.
    idle = F.broadcast(common.select("term").join(telling, "term", "left_anti"))
    wanted, _ = settle(_terms_of(rows, "row").join(idle, "term", "left_anti").join(telling, "term", "left_semi").select("row").distinct())
    places = _term_places(rows.join(wanted, "row", "left_semi").dropDuplicates(["row"])).join(idle, "term", "left_anti")
    return places.join(telling, "term").select("row", "start", "end", "share")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text, and all terms that reveal it.

    Returns ``doc_id``, a count for each of ``n_email, n_ip, n_card, n_phone``,
    ``spans`` and ``base_spans``, one row per input row. A span has ``kind_no``
    (a place in ``KINDS``, or the next number for a revealing term), ``start``
    and ``end`` in characters, and for a term the ``share`` of the value's
    information that it carries. Spans are sorted by kind and start, and spans
    of different kinds may overlap. A null text counts as empty and has none.
    Rows that repeat an id and a text are all returned, with the same spans. An
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.concat_ws(":", F.col(id_col), F.hex(F.xxhash64(text))).alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    # Texts with personal data, often few, stay beside their matches.
    ids, _ = settle(rows.withColumn("pieces", _pieces()).withColumn("text", F.when(F.size("pieces") > 0, F.col("text"))))
    found, _ = settle(_occurrences(ids))
    holders = ids.select("row", "text").where("text is not null")
    terms = revealing_terms(rows, found, holders).select("row", F.lit(len(KINDS)).alias("kind_no"), "start", "end", "share")
    spans = found.select("row", "kind_no", "start", "end", F.lit(None).cast("double").alias("share")).union(terms)
    by_row = spans.groupBy("row").agg(
        *[F.count_if(F.col("kind_no") == i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.array_sort(F.collect_list(F.struct("kind_no", "start", "end", "share"))).alias("spans"))
    none = F.array().cast(by_row.schema["spans"].dataType)
    return ids.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.coalesce("spans", none).alias("spans")).withColumn(
        "base_spans", F.filter("spans", lambda s: s["kind_no"] < len(KINDS)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in (*KINDS, "term")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` without its personal data.

    Values become their kind in brackets, and so do revealing terms unless
    they carry nearly all of a value's information: those are removed.
    Overlapping spans are replaced as one, by what the first becomes.
    """
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in (*KINDS, "term")])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["end"].alias("end"),
        F.when(s["share"] >= REMOVE_AT, "").otherwise(F.get(names, s["kind_no"])).alias("instead"))))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        joined = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] < state["at"], joined).otherwise(F.struct(
            span["end"].alias("at"), F.concat(state["out"], kept, span["instead"]).alias("out")))

    return F.aggregate(by_start, begin, replace, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
