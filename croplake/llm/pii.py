"""Personal data in texts: fixed patterns, and identifiers that share their contexts.

Emails, IP addresses, card numbers and phone numbers have patterns of their own. These
seeds teach contexts: up to two words before an identifier, alone or with the word after it.
A context is trusted if identifiers stand in nearly all its occurrences in the corpus. What else
stands there becomes known too, if it looks like an identifier at all, and can support further
contexts. Contexts and identifiers form a graph, scored in a few rounds. All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplake.llm.decontaminate import let
from croplake.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Starting only where a run of the first class starts (or the last match ended), and never
#: giving characters back, keeps the search linear; the matches are the same.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A number in groups that starts like a phone number, or any word with a digit or an at sign.
CANDIDATE = (r"(?<![^\x20\x09-\x0D])(?:[+(0][0-9().+-]*+(?:\x20[(]?[0-9][0-9().-]*+){1,6}+[^\x20\x09-\x0D]*+"
             r"|[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)")
MIN_DIGITS, MAX_DIGITS_IN_GROUPS = 5, 15
#: Amounts with marked thousands, and dates: no identifiers.
QUANTITY = (r"^[^0-9A-Za-z]*(?:[0-9]{1,3}(?:[,.][0-9]{3})+(?:[.,][0-9]+)?|[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}"
            r"|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})[^0-9A-Za-z]*$")
ADDRESS = r"^[^0-9]*[0-9]{1,3}(?:\.[0-9]{1,3}){3}[^0-9]*$"

#: Bits of the filters that pick the texts to join with contextual finds, and the contexts to count.
MARKS = 1 << 20

ROUNDS = 3
MIN_SEEDS = 5
TRUST = 0.9
#: Of what looks like an identifier in a context, the least share to be known before the rest is believed.
MIN_KNOWN = 0.5
OTHER = "id"

_SPAN = "struct<start:int,end:int,value:string,contexts:array<bigint>>"
BLOCK = 250


def before_each(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of some integers (0 or more), all those before it merged, by sum or greatest value; 0 for the first.

    Works in blocks, so the time grows little faster than the array. (Gathering the results in one aggregate
    copies all of them at each step.)
    """
    def merged(items: Column) -> Column:
        return F.aggregate(items, F.lit(0), merge)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))
    return let(blocks, lambda all_: let(F.transform(all_, merged), lambda ends: F.flatten(F.transform(all_, lambda block, b: let(
        merged(F.slice(ends, F.lit(1), b)), lambda base: F.transform(block, lambda _, i: merge(base, merged(F.slice(block, F.lit(1), i)))))))))


def _word_hashes(text: Column) -> Column:
    """A hash of each word in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+", -1), ""), lambda w: F.xxhash64(w))


def contexts(second: Column, before: Column, after: Column) -> Column:
    """The contexts of a place, as hashes: one or two words before it, each alone and with the word after it.

    Those with a missing word are NULL, the one of a single word comes first.
    """
    def key(number: int, *words: Column) -> Column:
        whole = words[0].isNotNull()
        for w in words[1:]:
            whole &= w.isNotNull()
        return F.when(whole, F.xxhash64(F.lit(number), *words))

    return F.array(key(0, before), key(1, second, before), key(2, before, after), key(3, second, before, after))


def places(text: Column, pattern: str, context: bool = False) -> Column:
    """Spans (start, end, value, contexts) of the pattern's matches, in code points.

    Their places follow from the lengths of the matches and of the text between them.
    Contexts are given with ``context`` only, and take words between the matches.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def gap(x: Column) -> Column:
        if not context:
            return F.struct(F.length(x).alias("n"))
        return let(_word_hashes(x), lambda w: F.struct(
            F.length(x).alias("n"), F.try_element_at(w, F.lit(1)).alias("first"),
            F.try_element_at(w, F.lit(-1)).alias("last"), F.try_element_at(w, F.lit(-2)).alias("second")))

    def spans(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda value, i: F.get(gaps, i)["n"] + F.length(value))

        def span(value: Column, i: Column, before: Column) -> Column:
            return let(F.get(gaps, i), lambda g: let(F.get(before, i) + g["n"], lambda begin: F.struct(
                begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"),
                (contexts(g["second"], g["last"], F.get(gaps, i + 1)["first"]) if context else F.lit(None).cast("array<bigint>")).alias("contexts"))))

        return let(let(lengths, lambda n: before_each(n, lambda x, y: x + y)), lambda before: F.transform(found, lambda value, i: span(value, i, before)))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, let(
        F.transform(F.split(text, pattern, -1), gap), lambda g: spans(m, g))).otherwise(none))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_like(p, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """(start, kind number, end) of all matches of PATTERNS that are valid, in order."""
    parts = []
    for i, kind in enumerate(KINDS):
        found = F.transform(F.filter(places(text, PATTERNS[kind]), _checker(kind)), _span(i))
        first = {"email": "@", "phone": "+", "ip": "."}.get(kind)
        parts.append(F.when(F.contains(text, F.lit(first)), found).otherwise(F.array().cast(_BASE)) if first else found)
    return F.array_sort(F.concat(*parts))


_BASE = "array<struct<start:int,kind:int,end:int>>"


def _checker(kind: str):
    return lambda s: _valid(kind, s["value"])


def is_kind(kind: int):
    return lambda s: s["kind"] == kind


def _span(kind: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))


def _identifiers(text: Column) -> Column:
    """Candidate identifiers with their contexts."""
    def likely(value: Column) -> Column:
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        return F.contains(value, F.lit("@")) | F.regexp_like(value, F.lit(ADDRESS)) | (
            (digits >= MIN_DIGITS) & (~F.contains(value, F.lit(" ")) | (digits <= MAX_DIGITS_IN_GROUPS)) & ~F.regexp_like(value, F.lit(QUANTITY)))

    return F.filter(places(text, CANDIDATE, context=True), lambda s: F.get(s["contexts"], 0).isNotNull() & likely(s["value"]))


def scan(docs: DataFrame, doc_id: str | None, text: str) -> DataFrame:
    """(doc_id, digest, base, candidates) per row.

    Candidates end before closing punctuation. They know whether a base span touches them (seed), whether they have
    an at sign (mail) and whether they are several words (grouped).
    """
    found = docs.select((F.col(doc_id) if doc_id else F.lit(None)).alias("doc_id"), F.md5(text).alias("digest"), F.coalesce(text, F.lit("")).alias("text"))
    found = materialize(found.select("doc_id", "digest", base_spans(F.col("text")).alias("base"),
                                     _identifiers(F.col("text")).alias("found")), "personal-data")

    def candidate(c: Column) -> Column:
        return let(F.regexp_replace(c["value"], r"[.,;:!?)\]}'\">]+$", ""), lambda value: F.struct(
            c["start"].alias("start"), (c["start"] + F.length(value)).alias("end"), F.xxhash64(value).alias("value"), c["contexts"].alias("contexts"),
            F.contains(value, F.lit("@")).alias("mail"), F.contains(value, F.lit(" ")).alias("grouped"),
            F.exists("base", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"])).alias("seed")))

    return found.select("doc_id", "digest", "base", F.transform("found", candidate).alias("candidates"))


def count_contexts(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """(context, total): how often each of the ``wanted`` contexts occurs in the texts, whatever stands in it.

    Contexts are picked by a filter of fixed size before they are counted, so most words are never shuffled.
    """
    words = docs.select(_word_hashes(F.col(text)).alias("w")).select(F.inline(F.arrays_zip(
        F.col("w"), F.concat(F.array(F.lit(None).cast("bigint")), "w"), F.slice("w", F.lit(3), F.size("w")))).alias("before", "second", "after"))
    every = words.where("before IS NOT NULL").select(F.explode(contexts(F.col("second"), F.col("before"), F.col("after"))).alias("context"))
    return every.where(F.col("context").isNotNull() & _marks(wanted, "context")).groupBy("context").agg(
        F.count(F.lit(1)).alias("total")).join(wanted, "context", "left_semi")


def discover(scanned: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(digest, more): spans of identifiers known only by their contexts. ``docs`` are the rows that were scanned.

    Scores run from 0 to 1; from TRUST on, something is known. A seed has 1, any other candidate the score of its best
    trusted context. A context's score is the sum of its known identifiers' scores over their number plus that of
    plain words in their place; other candidates count neither way, but may not outnumber the known ones (MIN_KNOWN). It
    takes MIN_SEEDS different known identifiers. Each round spreads scores one step further. A context of a single word
    says less, so one learnt from mail addresses finds only such, and one learnt from numbers only numbers.
    """
    places_ = scanned.where(F.size("candidates") > 0).groupBy("digest").agg(
        F.first("candidates").alias("candidates"), F.count(F.lit(1)).alias("copies")).select(
        "digest", "copies", F.explode("candidates").alias("c")).select("digest", "copies", "c.*")
    places_ = materialize(places_, "identifiers")
    links = places_.select("value", "seed", "mail", "grouped", "copies", F.posexplode("contexts").alias("kind", "context")).where(
        "context IS NOT NULL").withColumn("form", F.when(F.col("kind") == 0, F.col("mail").cast("int") + 1).otherwise(0))
    links = materialize(links.groupBy("context", "form", "value").agg(
        F.max("seed").alias("seed"), F.sum("copies").alias("n"),
        # The word after a number in groups isn't the one after its first group, where contexts are counted.
        F.sum(F.when(~F.col("grouped") | (F.col("kind") < 2), F.col("copies")).otherwise(0)).alias("n_words")), "identifier-contexts")
    wanted = materialize(links.groupBy("context", "form").agg(F.count(F.lit(1)).alias("values")).where(
        F.col("values") >= MIN_SEEDS).select("context").distinct(), "contexts")
    plain = materialize(count_contexts(docs, text, wanted).join(
        links.groupBy("context").agg(F.sum("n_words").alias("taken")), "context").select(
        "context", F.greatest(F.col("total") - F.col("taken"), F.lit(0)).alias("plain")), "context-counts")
    known = links.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    sure = F.col("score") >= TRUST
    for _ in range(ROUNDS):
        trusted = links.join(known, "value").groupBy("context", "form").agg(
            F.sum(F.when(sure, F.col("score") * F.col("n"))).alias("score"), F.sum(F.when(sure, F.col("n"))).alias("n_known"),
            F.count_if(sure).alias("values"), F.sum("n").alias("n")).join(plain, "context").where(
            (F.col("values") >= MIN_SEEDS) & (F.col("n_known") >= MIN_KNOWN * F.col("n"))).select(
            "context", "form", (F.col("score") / (F.col("n_known") + F.col("plain"))).alias("trust")).where(F.col("trust") >= TRUST)
        known = materialize(links.join(trusted, ["context", "form"], "left").groupBy("value").agg(F.greatest(
            F.max(F.col("seed").cast("double")), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")), "identifier-scores")
    new = known.where(sure).select("value")
    return places_.where("NOT seed").join(new, "value", "left_semi").groupBy("digest").agg(F.collect_set(F.struct(
        "start", F.lit(len(KINDS)).alias("kind"), "end")).alias("more"))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, base and spans, both arrays of (start, kind, end).

    kind is a number in KINDS; contextual finds, only in spans, have the number after
    the last. Ends are exclusive. A null text counts as empty. Repeated rows give
    repeated results. Other columns are ignored.
    """
    scanned = scan(docs, doc_id, text)
    more = materialize(discover(scanned, docs, text), "contextual-identifiers")
    return scanned.join(more, "digest", "left").select("doc_id", "base", F.array_sort(
        F.concat("base", F.coalesce("more", F.array().cast(_BASE)))).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, (*KINDS, OTHER)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _marks(rows: DataFrame, key: str) -> Column:
    """A condition on the column ``key`` that holds for all its values in ``rows``, and for few others while these are few.

    One bit of MARKS is set for each.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARKS)).cast("int")
    set_ = rows.groupBy(F.shiftright(place, 6).cast("long").alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)))).alias("bits"))
    cells = rows.sparkSession.range(MARKS // 64).join(set_, "id", "left").agg(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("cells"))
    bits = cells.select(F.col("cells.bits")).scalar()
    return F.getbit(F.get(bits, F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1


def _hidden(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind; overlapping spans become one, named for the first."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in (*KINDS, OTHER)])

    def pieces(ends: Column) -> Column:
        return F.transform(spans, lambda s, i: let(F.get(ends, i), lambda at: F.when(s["start"] >= at, F.concat(
            F.substring(text, at + 1, s["start"] - at), F.get(names, s["kind"]))).otherwise("")))

    ends = let(F.transform(spans, lambda s: s["end"]), lambda e: before_each(e, lambda x, y: F.greatest(x, y)))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(let(ends, pieces), ""), rest))


def without_personal_data(docs: DataFrame, text: str = "text", n_chars: str | None = None) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; ``n_chars`` is set to the new length.

    Overlapping spans become one, named for the first. Null texts and their ``n_chars`` stay as they are, as do
    texts without personal data; repeated rows stay repeated. An empty table gives an empty table.

    Fixed patterns are replaced where the text is. Only texts that may have contextual finds meet these in a join.
    """
    more = materialize(discover(scan(docs, None, text), docs, text), "contextual-identifiers")
    rows = docs.select(F.struct("*").alias("_row"), F.md5(text).alias("digest"))
    marked = F.coalesce(_marks(more, "digest"), F.lit(False))
    old, none = F.col(f"_row.`{text}`"), F.array().cast(_BASE)

    def changed(part: DataFrame, found: Column) -> DataFrame:
        new = let(F.array_sort(F.concat(base_spans(old), found)), lambda spans: _hidden(old, spans))
        return part.select("_row", F.when(old.isNotNull(), new).alias("_text"))

    result = changed(rows.where(~marked), none).unionAll(
        changed(rows.where(marked).join(more, "digest", "left"), F.coalesce("more", none)))
    values = {text: F.col("_text")}
    if n_chars:
        same = F.col("_text").eqNullSafe(old)
        values[n_chars] = F.when(same, F.col(f"_row.`{n_chars}`")).otherwise(F.length("_text").cast("long"))
    return result.select(*[values.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
