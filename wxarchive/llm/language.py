"""Language of web pages by Bayesian fusion of independent evidence.

For every page the posterior of a language is the product of
- the likelihood of its main text under byte-trigram frequencies of labelled documents,
- the likelihood of the declared markup language and of the address suffix, given the language,
- the prior of its host, smoothed towards that of its site (`example.org` for `www.example.org`), which
  in turn is smoothed towards that of all pages.
The last three come from grouped counts over all pages, in which each page counts for the language
that its text alone suggests. Smoothing lets rare hosts, suffixes and declarations fade into the
general distribution.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.main_text import main_text
from wxarchive.llm.storage import stored
from wxarchive.llm.words import BLOCK_BYTES, text_buffer

TRIGRAMS = 1 << 15
MAX_LANGUAGES = 500
# Overlapping trigrams repeat each other's evidence, and long texts would drown all else.
TEXT_WEIGHT = 1 / 3
MOST_TRIGRAMS = 300
HOST_PSEUDO_PAGES = 10.0
PSEUDO_PAGES = 1.0


def _trigrams(raw: np.ndarray) -> np.ndarray:
    """Hashed byte trigrams, A-Z lower-cased."""
    low = np.where((raw >= 65) & (raw <= 90), raw | 32, raw).astype(np.uint32)
    joined = low[:-2] << np.uint32(16) | low[1:-1] << np.uint32(8) | low[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(17)


def _trigram_totals(raw: np.ndarray) -> np.ndarray:
    """How often each trigram occurs in a text, counted in blocks so that long texts take no more memory."""
    total = np.zeros(TRIGRAMS, np.int64)
    for at in range(0, len(raw) - 2, BLOCK_BYTES):
        total += np.bincount(_trigrams(raw[at : at + BLOCK_BYTES + 2]), minlength=TRIGRAMS)
    return total


def _count_trigrams(batches):
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("lang").to_pylist()
        raw, offsets = text_buffer(batch.column("text"))
        for name, first, last in zip(names, offsets[:-1], offsets[1:], strict=True):
            total = totals.setdefault(name, np.zeros(TRIGRAMS, np.int64))
            total += _trigram_totals(raw[first:last])
    for name, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(total[found])], names=["lang", "trigram", "seen"])


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of the labelled documents and the log frequency of every trigram in each, over all texts."""
    counts = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_count_trigrams, "lang string, trigram long, seen long")
    found = counts.groupBy("lang", "trigram").agg(F.sum("seen").alias("seen")).groupBy("lang").agg(F.collect_list("trigram"), F.collect_list("seen"))
    rows = sorted(found.limit(MAX_LANGUAGES + 1).collect())
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = np.full((len(rows), TRIGRAMS), 0.5)
    for own, (_, trigrams, seen) in zip(table, rows, strict=True):
        own[trigrams] += seen
    return [r[0] for r in rows], np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32) if rows else table.astype(np.float32)


def text_evidence(pages: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """`page_id, url, declared, evidence`: log likelihood of the main text in every language; zeros without text."""

    def weigh(batches):
        for batch in batches:
            evidence = []
            for html in batch.column("html"):
                seen = _trigram_totals(np.frombuffer(main_text(html.as_py()).encode(), np.uint8))
                found, whole = np.flatnonzero(seen), max(1, seen.sum())
                evidence.append(frequencies[:, found] @ (seen[found] / whole) * min(whole, MOST_TRIGRAMS) * TEXT_WEIGHT)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "declared")), pa.array(evidence, pa.list_(pa.float64()))], names=["page_id", "url", "declared", "evidence"])

    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    rows = pages.select("page_id", "url", F.coalesce(declared, F.lit("")).alias("declared"), "html")
    return rows.mapInArrow(weigh, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, declared string, evidence array<double>")


def _given_language(pages: DataFrame, column: str, languages: list[str]) -> DataFrame:
    """Log chance of each value of `column` given each language, smoothed by the value's overall share: `column, <column>_log`."""
    totals = pages.agg(*_tally(languages)).first()
    pages_of = [float(totals[i] or 0) for i in range(len(languages))]
    counts = pages.groupBy(column).agg(F.count("best").alias("all"), F.array(*_tally(languages)).alias("seen"))
    whole = max(1.0, sum(pages_of))
    logs = [F.log((F.col("seen")[i] + PSEUDO_PAGES * (F.col("all") + 1) / (whole + 1)) / (pages_of[i] + PSEUDO_PAGES)) for i in range(len(languages))]
    return counts.select(column, F.array(*logs).alias(f"{column}_log"))


def _tally(languages: list[str]) -> list[Column]:
    return [F.count_if(F.col("best") == i).cast("double") for i in range(len(languages))]


def _host_priors(pages: DataFrame, languages: list[str]) -> DataFrame:
    """Log prior of each language per host, smoothed towards its site and that towards all pages: `host, host_log`.

    A site is the last two parts of a host name. A host that is its own site has the site's prior, so no page counts twice.
    """
    hosts = stored(pages.groupBy("host").agg(F.count("best").alias("all"), F.array(*_tally(languages)).alias("seen")), "host-counts")
    each = range(len(languages))
    sums = F.array(*(F.coalesce(F.sum(F.col("seen")[i]), F.lit(0.0)) for i in each))
    general = hosts.agg(sums.alias("seen")).first()["seen"]
    general = F.array(*(F.lit((seen + 1) / (sum(general) + len(languages))) for seen in general))

    def smoothed(towards: Column) -> Column:
        share = F.zip_with("seen", towards, lambda seen, prior: seen + HOST_PSEUDO_PAGES * prior)
        return F.transform(share, lambda pages: pages / (F.col("all") + HOST_PSEUDO_PAGES))

    site = F.substring_index("host", ".", -2).alias("site")
    sites = hosts.groupBy(site).agg(F.sum("all").alias("all"), sums.alias("seen")).select("site", smoothed(general).alias("site_prior"))
    prior = F.when(F.col("host") == F.col("site"), F.col("site_prior")).otherwise(smoothed(F.col("site_prior")))
    return hosts.withColumn("site", site).join(sites, "site").select("host", F.transform(prior, lambda share: F.log(share)).alias("host_log"))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Most likely language of every page: `page_id, url, lang, probability, declared`.

    `docs` with `text, lang` teach the languages. A page without text, address or declaration is
    judged by what is left; null html counts as an empty page. Of equally likely languages the
    alphabetically first wins. Repeated rows stay repeated. Without labelled documents `lang` and
    `probability` are null; without pages there are no rows.
    """
    languages, frequencies = learn_languages(docs)
    weighed = text_evidence(pages, frequencies)
    if not languages:
        return weighed.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"), "declared")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    best = F.when(F.array_max("evidence") != F.array_min("evidence"), F.array_position("evidence", F.array_max("evidence")) - 1)
    known = stored(weighed.withColumn("host", host).withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("best", best), "page-evidence")
    fused = known
    for table, column in ((_given_language(known, "declared", languages), "declared"), (_given_language(known, "suffix", languages), "suffix"), (_host_priors(known, languages), "host")):
        fused = fused.join(stored(table, f"{column}-evidence"), column, "left")
    total = F.transform(F.sequence(F.lit(0), F.lit(len(languages) - 1)), lambda i: sum((F.get(c, i) for c in ("declared_log", "suffix_log", "host_log")), F.get("evidence", i)))
    fused = fused.select("page_id", "url", "declared", total.alias("total")).withColumn("most", F.array_max("total"))
    names = F.array(*map(F.lit, languages))
    share = 1 / F.aggregate("total", F.lit(0.0), lambda done, x: done + F.exp(x - F.col("most")))
    return fused.select("page_id", "url", F.get(names, (F.array_position("total", F.col("most")) - 1).cast("int")).alias("lang"), share.alias("probability"), "declared")
