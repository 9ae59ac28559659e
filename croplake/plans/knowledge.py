"""Knowledge-base text jobs: document load, TF-IDF index, top-k search, answers.

The term index is a long table (doc, term, weight) built with group-bys, so it
scales with the corpus; a query's score with a document is the sum over the
terms they share (an equi-join on term), never a dense matrix or a
question x document product. Only documents that can reach the first places
are scored (see operators/best_matches.py); the zero-score places of a short result
list are filled from the first documents by source, which are the only zero-score
documents that can rank there. Chinese questions, which share words but rarely
whole clauses with a text, are searched by neighbouring characters instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplake import params
from croplake.operators.best_matches import best_matches
from croplake.operators.latest import last_n_per_key
from croplake.session import materialize
from croplake.sources.tables import Tables

# A token is a maximal run of Unicode letters, digits or underscore (a run of
# Chinese characters is one token).
TOKEN = r"[\p{L}\p{N}_]+"
WHITE_RUN = r"(?U)\s+"
EDGE_WHITE = r"(?U)^\s+|\s+$"


def normalized(text: Column) -> Column:
    """Lower-cased text with white-space runs made one space."""
    return F.regexp_replace(F.lower(text), WHITE_RUN, " ")


def tokens(text: Column) -> Column:
    """Tokens of the normalized text."""
    return F.regexp_extract_all(normalized(text), F.lit(TOKEN), F.lit(0))


def with_pairs(toks: Column) -> Column:
    """Tokens followed by each adjacent token pair joined by one space.

    ``toks`` must be a column reference (not an expression): it is read
    several times, and expressions inside lambdas are not shared.
    """
    n = F.size(toks)
    pairs = F.when(n >= 2, F.transform(F.arrays_zip(F.slice(toks, 1, n - 1), F.slice(toks, 2, n - 1)),
                                       lambda z: F.concat_ws(" ", z["0"], z["1"])))
    return F.concat(toks, F.coalesce(pairs, F.array().cast("array<string>")))


def doc_title(content: Column, stored_title: Column, source: Column) -> Column:
    """First line starting with '#' (marks removed, trimmed); else the stored
    title when non-empty; else the source file name without extension."""
    lines = F.split(content, r"\r\n|\r|\n")
    heading = F.get(F.filter(lines, lambda line: line.startswith("#")), 0)
    from_heading = F.regexp_replace(F.regexp_replace(heading, r"^#+", ""), EDGE_WHITE, "")
    stem = F.regexp_replace(F.element_at(F.split(source, "/"), -1), r"(?<=.)\.[^.]*$", "")
    return F.coalesce(from_heading, F.when(F.length(stored_title) > 0, stored_title), stem)


def docs_loaded(docs: DataFrame) -> DataFrame:
    firsts = docs.groupBy("content").agg(F.min("id").alias("_first"))
    return (docs.join(firsts, "content", "left")
            .select("id", "source",
                    doc_title(F.col("content"), F.col("title"), F.col("source")).alias("title"),
                    F.length("content").cast("bigint").alias("chars"),
                    F.when(F.col("_first") < F.col("id"), F.col("_first")).alias("content_hash_dup_of")))


def knowledge_docs_load(spark: SparkSession, root: str) -> DataFrame:
    """Per document: title, size in characters and the earlier copy it repeats."""
    return docs_loaded(Tables(spark, root).knowledge_docs)


def word_terms(texts: DataFrame, key: str) -> DataFrame:
    """(key, term) for each word and word pair; ``texts`` has the key and ``_text``."""
    toks = texts.select(key, tokens(F.col("_text")).alias("_tok"))
    return toks.select(key, F.explode(with_pairs(F.col("_tok"))).alias("term"))


def character_terms(texts: DataFrame, key: str) -> DataFrame:
    """(key, term) for each two and three neighbouring characters within a word."""
    words = texts.select(key, F.explode(tokens(F.col("_text"))).alias("_word"))
    chars = words.select(key, F.regexp_extract_all("_word", F.lit("(?s)."), F.lit(0)).alias("_chars"))
    runs = F.transform("_chars", lambda c, i: F.array(
        c, F.get("_chars", i + 1), F.get("_chars", i + 2)))
    grams = F.flatten(F.transform(runs, lambda r: F.array(F.concat(r[0], r[1]), F.concat(r[0], r[1], r[2]))))
    return chars.select(key, F.explode(F.array_compact(grams)).alias("term"))


def term_counts(df: DataFrame, key: str, text: str, terms: Callable[[DataFrame, str], DataFrame] = word_terms) -> DataFrame:
    """(key, term, tf) for the terms of a text column; a NULL text has none."""
    texts = df.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return terms(texts, key).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def idf_table(doc_tf: DataFrame, n_docs: Column) -> DataFrame:
    """idf(t) = ln((1 + n) / (1 + df(t))) + 1 (smoothed)."""
    return (doc_tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .select("term", (F.log((F.lit(1) + n_docs) / (F.lit(1) + F.col("df"))) + 1).alias("idf")))


def l2_normalized(weights: DataFrame, key: str) -> DataFrame:
    norms = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"))
    return (weights.join(norms, key)
            .select(key, "term", (F.col("raw") / F.col("_norm")).alias("weight")))


def tfidf_index(docs: DataFrame, terms: Callable[[DataFrame, str], DataFrame] = word_terms) -> tuple[DataFrame, DataFrame]:
    """(index (id, term, weight), idf (term, idf)) of the documents."""
    tf = term_counts(docs, "id", "content", terms)
    idf = idf_table(tf, docs.agg(F.count(F.lit(1))).scalar())
    raw = tf.join(idf, "term").select("id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    return l2_normalized(raw, "id"), idf


def knowledge_tfidf_index(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed TF-IDF weights of words and word pairs, L2-normalised per document."""
    index, _ = tfidf_index(Tables(spark, root).knowledge_docs)
    return index


def excerpt_text(content: Column) -> Column:
    """Document text as excerpts are cut from it: '#' removed, white-space runs as one space."""
    return F.regexp_replace(F.regexp_replace(content, "#", ""), WHITE_RUN, " ")


def excerpt(cleaned: Column, question: Column, length: int = 150) -> Column:
    """150 characters of the cleaned document from 30 before the first question
    piece found in it (exact case), else from the start.

    ``cleaned`` must be a column reference holding ``excerpt_text(content)``.
    """
    pieces = F.filter(F.split(F.coalesce(question, F.lit("")), r"[^\p{L}\p{N}_]+"), lambda p: p != "")
    found = F.filter(F.transform(pieces, lambda p: F.instr(cleaned, p)), lambda pos: pos > 0)
    start0 = F.coalesce(F.greatest(F.get(found, 0) - 1 - 30, F.lit(0)), F.lit(0))
    return F.regexp_replace(F.substring(cleaned, start0 + 1, length), EDGE_WHITE, "")


def ranked(docs: DataFrame, questions: DataFrame, top_k: int = 3, terms: Callable[[DataFrame, str], DataFrame] = word_terms,
           digits: int = 12) -> DataFrame:
    """(question_id, id, rank, score): the ``top_k`` documents of each question by cosine, then by source and id.

    Scores are rounded to ``digits`` places before they are compared, so that the order in which terms are added
    up makes no difference.
    """
    index, idf = tfidf_index(docs, terms)
    index = materialize(index, "text-index")
    q_tf = term_counts(questions, "question_id", "text", terms)
    q_raw = q_tf.join(idf, "term").select("question_id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    q_w = materialize(l2_normalized(q_raw, "question_id").select(F.col("question_id").alias("query"), "term", F.col("weight").alias("qw")), "questions")
    matched = best_matches(index.withColumnRenamed("id", "doc"), q_w, top_k).select(
        F.col("query").alias("question_id"), F.col("doc").alias("id"), F.round("score", digits).alias("score"))
    # Zero-score filler: the first top_k documents by source, as a constant array.
    first_ids = docs.orderBy("source", "id").limit(top_k).agg(F.collect_list("id")).scalar()
    filler = questions.select("question_id", F.explode(first_ids).alias("id"), F.lit(0.0).alias("score"))
    cand = (matched.unionByName(filler).groupBy("question_id", "id").agg(F.max("score").alias("score"))
            .join(docs.select("id", "source"), "id"))
    return last_n_per_key(cand, "question_id", [F.desc("score"), F.asc("source"), F.asc("id")], top_k, "rank").select(
        "question_id", "id", F.col("rank").cast("int").alias("rank"), "source", "score")


def search(docs: DataFrame, questions: DataFrame, top_k: int = 3) -> DataFrame:
    """The ``top_k`` documents of each question by words and word pairs, with titles and excerpts."""
    loaded = docs.select("id", excerpt_text(F.col("content")).alias("_clean"),
                         doc_title(F.col("content"), F.col("title"), F.col("source")).alias("title"))
    return (ranked(docs, questions, top_k).join(loaded, "id").join(questions.select("question_id", "text"), "question_id")
            .select("question_id", "rank", "source", "title", F.round("score", 4).alias("score"),
                    excerpt(F.col("_clean"), F.col("text")).alias("excerpt")))


def search_characters(docs: DataFrame, questions: DataFrame, top_k: int = 3) -> DataFrame:
    """The ``top_k`` documents of each question by neighbouring characters; scores equal in 4 places are ties."""
    titles = docs.select("id", doc_title(F.col("content"), F.col("title"), F.col("source")).alias("title"))
    return ranked(docs, questions, top_k, character_terms, 4).join(titles, "id").select("question_id", "rank", "source", "title", "score")


def knowledge_search_characters(spark: SparkSession, root: str) -> DataFrame:
    """Every stored question answered with three documents that share its characters, for text without spaces."""
    t = Tables(spark, root)
    return search_characters(t.knowledge_docs, t.questions)


def knowledge_search_topk(spark: SparkSession, root: str) -> DataFrame:
    """Every stored question answered with its three most similar documents."""
    t = Tables(spark, root)
    return search(t.knowledge_docs, t.questions)


# ------------------------------------------------------------- answers

def weather_hint(row: Column) -> Column:
    """One sentence on what the newest weather record means for field work."""
    humid, wet = row["humidity"] >= params.DISPATCH_HUMIDITY, row["rainfall"] >= params.DISPATCH_RAINFALL
    meaning = F.when(humid & wet, "雨后湿度大，先查低洼田块").when(humid, "湿度偏大，病害容易扩散").when(
        wet, "雨量较大，请检查沟渠").otherwise("没有需要特别安排的天气")
    return F.coalesce(F.concat(row["town"], F.lit("："), meaning), F.lit("缺少气象数据"))


def answers(docs: DataFrame, questions: DataFrame, farms: DataFrame, town_weather: DataFrame) -> DataFrame:
    """Per question a text of up to three numbered parts: sources with their excerpts,
    the riskiest farms and the weather; and the same facts as columns."""
    worst = F.array_sort(F.collect_list(F.struct(F.negative("current_risk_score").alias("order"), "farm_id", "name", "town")))
    names = (farms.filter(F.col("risk_level") == params.HIGH)
             .orderBy(F.desc("current_risk_score"), "farm_id").limit(5)
             .agg(F.array_join(F.transform(worst, lambda f: F.concat(f["name"], F.lit("（"), f["town"], F.lit("）"))), "，")).scalar())
    newest = town_weather.agg(F.max_by(F.struct("town", "humidity", "rainfall"), F.struct("record_date", "id"))).scalar()
    cites = search(docs, questions).groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "source", "title", "score", "excerpt"))).alias("citations"))
    facts = questions.join(cites, "question_id", "left").select(
        "question_id", names.alias("high_risk_farms"), weather_hint(newest).alias("weather_hint"), "citations")
    quoted = F.array_join(F.transform("citations", lambda c: F.concat(
        F.lit("["), c["rank"].cast("string"), F.lit("] "), c["title"], F.lit(" — "), c["excerpt"])), "\n")
    parts = F.filter(F.array(quoted, F.concat(F.lit("风险最高的地块："), F.nullif("high_risk_farms", F.lit(""))),
                             F.concat(F.lit("天气："), F.col("weather_hint"))), lambda p: p.isNotNull() & (p != ""))
    return facts.withColumn("answer", F.array_join(parts, "\n\n"))


def answer_context(spark: SparkSession, root: str) -> DataFrame:
    """Assistant answer context for each stored question."""
    t = Tables(spark, root)
    return answers(t.knowledge_docs, t.questions, t.farms, t.town_weather)


#: The two forms in which answers mark a cited passage: ##3$$ and [ID:3].
CITATION_MARK = r"##\d+\$\$|\[ID:\d+\]"
UNNAMED_SOURCE = "未命名资料"


def clean_answer(text: Column) -> Column:
    """Answer text for plain display: no citation marks, heading or bold marks, one blank line at most."""
    plain = F.regexp_replace(text, rf"{CITATION_MARK}|\*\*|(?m:^#+[ \t]*)", "")
    return F.regexp_replace(F.regexp_replace(plain, r"\n(?:[ \t]*\n){2,}", "\n\n"), EDGE_WHITE, "")


def first_citations(chunks: DataFrame) -> DataFrame:
    """The first passage that each answer cites from each source.

    ``chunks``: answer_id, pos, document_name, similarity. A missing similarity counts as 0;
    passages without a name are one source.
    """
    named = chunks.select("answer_id", "pos", F.coalesce(F.nullif("document_name", F.lit("")), F.lit(UNNAMED_SOURCE)).alias("source"),
                          F.coalesce("similarity", F.lit(0.0)).alias("similarity"))
    firsts = named.groupBy("answer_id", "source").agg(F.min(F.struct("pos", "similarity")).alias("first"))
    return firsts.select("answer_id", "first.pos", "source", F.regexp_replace("source", r"\.[^.]*$", "").alias("title"),
                         F.round(F.least(F.greatest("first.similarity", F.lit(0.0)), F.lit(1.0)), 4).alias("score"))


def answer_citation_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Stored answers as plain text, with the first citation of each of their sources.

    An answer without citations has one row without a source. Of rows that share an answer_id the
    smallest text stays; their citations are taken together.
    """
    stored = Tables(spark, root).citation_chunks.where("answer_id IS NOT NULL")
    cites = first_citations(stored.select("answer_id", F.posexplode("chunks").alias("pos", "c")).select("answer_id", "pos", "c.*"))
    texts = stored.groupBy("answer_id").agg(clean_answer(F.min("answer")).alias("answer"))
    return texts.join(cites, "answer_id", "left").select("answer_id", "pos", "source", "title", "score", "answer")
