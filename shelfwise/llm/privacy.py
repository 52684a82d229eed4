"""Personal data in texts, and the words that give it away, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored, table

KINDS = ("email", "ip", "card", "phone")
TERM = len(KINDS)

# Repetitions are possessive and a run of characters is tried from its start
# only (or where the last match ended), so long texts take linear time.  The
# matches are those of the plain forms beside them.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without these hold no valid match; they are cheap to rule out.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
WORD = r"\p{L}++"


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return F.when((F.length(digits) - i) % 2 == 1, twice).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + worth(i))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)


def _spans(text: Column, pattern: str, kind: int, valid) -> Column:
    """array<struct<kind, start, end>> of the valid matches; code points, end exclusive.

    A match starts where the pieces between matches and the matches before it end.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )
    span = "struct<kind:int,start:int,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(acc: Column, s: Column) -> Column:
        begin = acc["at"] + s["gap"]
        end = begin + F.coalesce(F.length(s["match"]), F.lit(0))
        new = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end")).cast(span)
        return F.struct(
            end.alias("at"),
            F.when(s["match"].isNotNull() & valid(s["match"]), F.concat(acc["found"], F.array(new)))
            .otherwise(acc["found"]).alias("found"),
        )

    return F.aggregate(steps, start, step, lambda acc: acc["found"])


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers, by kind and start; each kind on its own."""
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    found = [
        F.when(text.rlike(HINTS[k]), _spans(text, PATTERNS[k], i, lambda m, k=k: _valid(k, m))).otherwise(none)
        for i, k in enumerate(KINDS)
    ]
    return F.concat(*found)


def _entities(text: Column, spans: Column) -> Column:
    """A hash for each different entity among the spans."""
    value = lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])
    return F.array_distinct(F.transform(spans, lambda s: F.xxhash64(s["kind"], value(s))))


def _text_terms(texts: DataFrame) -> DataFrame:
    """(text_hash, term): the different lower-case words of each text, without those in e-mail addresses.

    The other kinds of personal data hold no letters.
    """
    outside = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", PATTERNS["email"], " ")).otherwise(F.col("text"))
    words = F.array_distinct(F.transform(F.split(outside, r"\P{L}+"), F.lower))
    return texts.select("text_hash", F.explode(words).alias("term")).where("term != ''")


def revealing_terms(holders: DataFrame, texts: DataFrame, bits: float) -> DataFrame:
    """(text_hash, term, left_bits): words that leave at most ``bits`` bits of doubt about an entity of their text.

    ``texts`` has (text_hash, text), each text once, so that copies prove
    nothing; ``holders`` those with personal data, and their ``entities``.  The
    doubt is -log2 of the share of the word's texts that hold the entity.  The
    share is smoothed by one more text, which holds the entity with half the
    rate at which the entity's own texts have the word.  So the only texts of a
    rare entity count, and chance neighbours of a frequent one do not.
    """
    least = 2.0 ** -bits
    # Entities that stand in the same texts have the same counts and are treated as one.
    held = holders.select("text_hash", F.explode("entities").alias("entity"))
    places = stored(held.groupBy("entity").agg(
        F.count(F.lit(1)).alias("texts"), F.bit_xor("text_hash").alias("places")), "entity-places")
    groups = stored(held.join(places, "entity").select("text_hash", "texts", "places").distinct(), "entity-groups")

    # Only words that mostly stand in texts with personal data can reveal any.
    uses = _text_terms(texts).groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    near = _text_terms(holders).groupBy("term").agg(F.count(F.lit(1)).alias("near"))
    enough = lambda n: F.col(n) + 0.5 >= least * (F.col("uses") + 1)
    telling = stored(near.join(uses, "term").where(enough("near")).select("term", "uses"), "telling-terms")
    placed = stored(_text_terms(holders).join(telling, "term"), "placed-terms")
    pairs = stored(placed.join(groups, "text_hash").where(enough("texts")), "entity-terms")

    both = F.count(F.lit(1))
    share = (both + both / (2 * F.col("texts"))) / (F.col("uses") + 1)
    reveals = stored(
        pairs.groupBy("term", "uses", "texts", "places").agg((-F.log2(share)).alias("left_bits"))
        .where(F.col("left_bits") <= bits).drop("uses"), "revealing-terms",
    )
    return pairs.join(reveals, ["term", "texts", "places"]).groupBy("text_hash", "term").agg(
        F.min("left_bits").alias("left_bits"))


def _term_spans(text: Column, spans: Column, terms: Column, removed: Column) -> Column:
    """array<struct<kind, start, end, remove>> of the words in ``terms`` that stand outside the spans."""
    found = _spans(text, WORD, TERM, lambda m: F.array_contains(terms, F.lower(m)))
    free = F.filter(found, lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    word = lambda t: F.lower(F.substring(text, t["start"] + 1, t["end"] - t["start"]))
    return F.transform(free, lambda t: F.struct(
        t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end"),
        F.array_contains(removed, word(t)).alias("remove")))


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_bits: float = 0.5, remove_bits: float = 0.1,
) -> DataFrame:
    """(doc_id, text_hash, spans, terms), a row for each input row.

    ``spans`` lists e-mail addresses, IP addresses, card and phone numbers.
    ``terms`` lists the words of the same text that would still give them away
    once they are masked, by their co-occurrence in the whole corpus; ``remove``
    is true if a word leaves next to no doubt and is to be removed, else a more
    general word should stand for it.

    A null text counts as empty and has no spans.  Repeated rows get the same
    spans.  ``text_hash`` tells apart rows that repeat an id with another text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    found = stored(texts.withColumn("spans", base_spans(F.col("text"))).select(
        "doc_id", "text_hash", "spans", F.when(F.size("spans") > 0, F.col("text")).alias("text")), "personal-data")
    holders = stored(
        found.where("text is not null").select("text_hash", "text", "spans").dropDuplicates(["text_hash"])
        .withColumn("entities", _entities(F.col("text"), F.col("spans"))), "texts-with-personal-data",
    )
    reveals = revealing_terms(holders, texts.select("text_hash", "text").dropDuplicates(["text_hash"]), generalise_bits)
    listed = stored(reveals.groupBy("text_hash").agg(
        F.collect_list("term").alias("listed"),
        F.collect_list(F.when(F.col("left_bits") <= remove_bits, F.col("term"))).alias("removed")), "terms-of-texts")
    terms = stored(holders.join(listed, "text_hash").select(
        "text_hash", _term_spans(F.col("text"), F.col("spans"), F.col("listed"), F.col("removed")).alias("terms")), "term-spans")
    none = F.array().cast(terms.schema["terms"].dataType)
    return found.select("doc_id", "text_hash", "spans").join(terms, "text_hash", "left").select(
        "doc_id", "text_hash", "spans", F.coalesce("terms", none).alias("terms")
    )


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """(doc_id, text): personal data masked by its kind, revealing words generalised to ``[term]`` or removed."""
    found = stored(personal_data(docs, id_col, text_col, **settings).dropDuplicates(["doc_id", "text_hash"]), "spans")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    cut = lambda s, gone: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), gone.alias("gone"))
    cuts = F.array_sort(F.concat(F.transform("spans", lambda s: cut(s, F.lit(False))),
                                 F.transform("terms", lambda s: cut(s, s["remove"]))))
    label = lambda s: F.when(s["gone"], "").otherwise(
        F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, (*KINDS, "term"))), s["kind"] + 1), F.lit("]")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] >= acc["at"],
               F.concat(acc["out"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), label(s)))
        .otherwise(acc["out"]).alias("out"),
    )
    clean = F.aggregate(cuts, start, step, lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["text_hash"] == found["text_hash"])
    return rows.join(found, same).select(rows["doc_id"], clean.alias("text"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts by kind, all spans and a digest of the base spans, for every document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, (*KINDS, "term"))), s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("bigint")
    base, added = listed(F.col("spans")), listed(F.col("terms"))
    return personal_data(table(spark, source_dir, "documents")).select(
        "doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)), F.sha2(base, 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(added, F.lit(""))).alias("spans"),
        F.size("terms").cast("bigint").alias("n_term"),
    )
