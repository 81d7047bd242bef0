"""Language identification by fusing the evidence about a text.

Four sources speak about a record's language: its text (letter trigrams), the
language its markup or metadata declares, the suffix of its address, and what
its host usually writes. Each is a probability learned from the table itself,
and their product gives the posterior. "und" stands for no known language.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.tables import per_batch, written
from tabreg.sources.tables import read_table

TRAINING_ROWS = 20_000
LEAST_RECORDS = 2
EVIDENCE = 200
SMOOTHING = 20.0
FEATURES = 1 << 16
NONE = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def trigrams(text: str) -> np.ndarray:
    """Codes of the byte trigrams of the lower-cased words, in at most `FEATURES` values."""
    words = " ".join(_LETTERS.findall(text.lower()))
    if not words:
        return np.zeros(0, np.uint16)
    x = np.frombuffer(f" {words} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint16)
    return x[:-2] * np.uint16(7919) + x[1:-1] * np.uint16(263) + x[2:]


def text_model(records: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and, for each trigram, its log probability in each of them.

    A language is a value that at least `LEAST_RECORDS` records declare, however
    many others there are. Each is fitted on an equal share of about
    `training_rows` records, chosen by a hash of the text, or on all it has.
    The last column is "und": every trigram alike.
    """
    labelled = records.where("declared is not null and text is not null")
    sizes = {r.declared: r.n for r in labelled.groupBy("declared").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_RECORDS).collect()}
    names = sorted(sizes)
    counts = np.zeros((FEATURES, len(names) + 1))
    if names:
        every = F.create_map(*(F.lit(x) for k in names for x in (k, max(1, sizes[k] * len(names) // training_rows))))
        sample = labelled.where(F.col("declared").isin(names)).where(F.pmod(F.xxhash64("text"), every[F.col("declared")]) == 0)

        def step(batch):
            declared = np.array(batch.column("declared").to_pylist(), object)
            spoken = batch.column("text").to_pylist()
            for name in set(declared):
                n = np.bincount(np.concatenate([trigrams(spoken[i]) for i in np.flatnonzero(declared == name)]), minlength=FEATURES)
                seen = np.flatnonzero(n)
                yield {"name": [name] * len(seen), "feature": seen, "n": n[seen]}

        found = per_batch(sample.select("declared", "text"), step, "name string, feature long, n long")
        rows = found.groupBy("name", "feature").agg(F.sum("n").alias("n")).toPandas()
        counts[rows.feature, [names.index(x) for x in rows["name"]]] = rows.n
    weight = np.log((counts + 0.1) / (counts + 0.1).sum(axis=0))
    weight[:, -1] = -np.log(FEATURES)
    return [*names, NONE], weight.astype(np.float32)


def identify(records: DataFrame, key: list[str], training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The language of every record: columns `key`, language, confidence, accepted.

    `records` has text, declared (a language code), host and suffix, all of
    them nullable: missing evidence says nothing. `accepted` is false where
    there are no letters or "und" is the likeliest answer. A text's trigrams
    overlap, so n of them count as n / (1 + n / EVIDENCE) independent ones.
    Host habits are counts of what the texts alone look like, smoothed towards
    the host's domain, that towards the address suffix, and that towards all
    records. Ties go to the first name in alphabetical order.
    """
    names, weight = text_model(records, training_rows)
    k = len(names)
    shipped = records.sparkSession.sparkContext.broadcast(weight)

    def step(batch):
        weight = shipped.value
        scores = np.zeros((batch.num_rows, k))
        letters = np.zeros(batch.num_rows, np.int64)
        for i, text in enumerate(batch.column("text").to_pylist()):
            codes = trigrams(text or "")
            letters[i] = n = len(codes)
            for at in range(0, n, 1 << 16):
                scores[i] += weight[codes[at : at + (1 << 16)]].sum(axis=0, dtype=np.float64)
            scores[i] /= 1 + n / EVIDENCE
        guess = [names[j] if n else None for j, n in zip(scores.argmax(axis=1), letters)]
        yield {c: batch.column(c) for c in (*key, "declared", "host", "suffix")} | {"scores": list(scores), "guess": guess}

    known = F.when(F.col("declared").isin(names), F.col("declared")).when(F.col("declared").isNotNull(), F.lit("other"))
    slim = records.select(*key, "text", known.alias("declared"), "host", "suffix")
    schema = ", ".join(f"{c} long" for c in key) + ", declared string, host string, suffix string, scores array<double>, guess string"
    scored = written(per_batch(slim, step, schema).withColumn("domain", F.regexp_extract(F.coalesce("host", F.lit("")), r"([^.]*\.)?[^.]*$", 0)), "language-scores")

    tally = [F.count(F.when(F.col("guess") == x, 1)).cast("double").alias(f"n{i}") for i, x in enumerate(names)]
    everywhere = np.array(scored.agg(*tally).first(), float) + 1
    prior = F.array(*(F.lit(float(x)) for x in everywhere / everywhere.sum()))
    chain = ["suffix", "domain", "host"]
    levels = scored.groupBy(*chain).agg(*tally)
    for depth in range(1, 4):
        above = chain[:depth]
        habits = levels.groupBy(*above).agg(*(F.sum(f"n{i}").alias(f"m{i}") for i in range(k)))
        levels = levels.join(habits.select(*(F.col(c).alias(f"_{c}") for c in above), F.array(*(f"m{i}" for i in range(k))).alias(f"at{depth}")), reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in above))).drop(*(f"_{c}" for c in above))
    for depth in range(1, 4):
        counts = F.col(f"at{depth}")
        whole = sum((counts[i] for i in range(k)), F.lit(0.0))
        prior = F.array(*((counts[i] + SMOOTHING * prior[i]) / (whole + SMOOTHING) for i in range(k)))
        levels = levels.withColumn(f"prior{depth}", prior)
        prior = F.col(f"prior{depth}")
    habits = written(levels.select(*(F.col(c).alias(f"_{c}") for c in chain), prior.alias("prior")), "host-habits")

    said = {(r.declared, r.guess): r["count"] for r in scored.where("declared is not null and guess is not null").groupBy("declared", "guess").count().collect()}
    spoken = [*names, "other"]
    trust = {d: [float(np.log((said.get((d, x), 0) + 1) / (sum(said.get((e, x), 0) for e in spoken) + len(spoken)))) for x in names] for d in spoken}
    declared = reduce(lambda rest, d: F.when(F.col("declared") == d, F.array(*map(F.lit, trust[d]))).otherwise(rest), spoken, F.array(*[F.lit(0.0)] * k))

    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in chain))
    fused = scored.join(habits, same).withColumn("trust", declared)
    fused = fused.withColumn("all", F.array(*(F.col("scores")[i] + F.log(F.col("prior")[i]) + F.col("trust")[i] for i in range(k))))
    best = F.array_max("all")
    total = sum((F.exp(F.col("all")[i] - best) for i in range(k)), F.lit(0.0))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("all", best).cast("int"))
    out = fused.select(*key, F.when(F.col("guess").isNull(), NONE).otherwise(language).alias("language"), (1 / total).alias("confidence"))
    return out.withColumn("accepted", F.col("language") != NONE)


def document_records(docs: DataFrame) -> DataFrame:
    """Evidence about documents: their declared language, and their source as the host."""
    return docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("page_id"), "text", F.lower("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))


def page_records(pages: DataFrame) -> DataFrame:
    """Evidence about web pages: text between tags, the html element's lang, host and address suffix."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(
        F.lit(None).cast("long").alias("doc_id"),
        F.col("page_id").cast("long"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang=["']?([a-z]+)""", 1)), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1), F.lit("")).alias("suffix"),
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """`docs` without the documents in no known language.

    Rows without an id stay, since nothing can be said about them.
    """
    rejected = identify(document_records(docs), ["doc_id"]).where("not accepted and doc_id is not null").select("doc_id").distinct()
    return docs.join(written(rejected, "no-language"), "doc_id", "left_anti").select(docs.columns)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and of every web page (one of doc_id and page_id is null)."""
    records = document_records(read_table(spark, folder, "documents")).unionByName(page_records(read_table(spark, folder, "pages")))
    return identify(records, ["doc_id", "page_id"])
