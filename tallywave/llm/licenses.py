"""Licence detection by matching digests of canonicalised text.

Texts are canonicalised to remove differences that don't affect the licence, loosely following the SPDX matching
guidelines. The SHA-256 of the canonical text is the key for a hash join with the catalogue. A licence file is a
whole document, while a notice is a single paragraph or line, so paragraphs and lines are also looked up separately.
There is no partial matching: changing one word, such as adding `not`, produces a different digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm.texts import select_id_and_text, text_or_empty
from tallywave.operators.cleaning import add_missing_columns
from tallywave.runtime import broadcast_if_small

SCOPES = ("document", "paragraph", "line")

# Maps spelling variants to their canonical form. Applied after spaces and punctuation are removed.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_COMMENT_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright:? *+(?:\(c\)|[©0-9\[<{])|©|\(c\) *+[0-9]{4})[^\n]*+"
)
_LIST_MARKER_PATTERN = r"(?:[0-9]{1,2}[.)]|\([0-9a-z]\))(?=[ \t])"
_IGNORED_PATTERN = rf"(?md)^{_COMMENT_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}(?:\n{_COMMENT_PREFIX_PATTERN}all rights reserved)?|{_LIST_MARKER_PATTERN})"


def _canonicalize_lines(text: Column) -> Column:
    """Normalise text to lowercase letters, digits and line breaks, removing copyright lines and list markers."""
    text = F.replace(
        F.regexp_replace(F.lower(text), _IGNORED_PATTERN, ""), F.lit("&"), F.lit("and")
    )
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", "")
    for variant, canonical in (
        _SPELLING_VARIANTS | {"copyright\nowner": "copyright\nholder"}
    ).items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n"), F.lit("")), 256)


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    entries = add_missing_columns(catalog, ["text", "canonical_sha256"], "string")
    digest = F.coalesce(
        F.lower("canonical_sha256"), _digest(_canonicalize_lines(text_or_empty()))
    ).alias("digest")
    digests = (
        entries.select(F.col("license_id").cast("string"), digest).dropna().distinct()
    )
    return digests.filter(F.col("digest") != _digest(F.lit("")))


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up every document, paragraph and line in a catalogue of license_id and text.

    Returns doc_id, canonical_sha256 (of the whole text), licenses (all matches, sorted), and the license_id and scope
    of the best match. The best match has the widest scope in `SCOPES`, with ties broken by license_id. Both columns
    are null if nothing matches, as for a null or empty text. Rows are deduplicated by id and canonical text, and
    other columns are ignored. Catalogue rows with a null id or empty canonical text are skipped. A catalogue row may
    provide the `canonical_sha256` from an earlier scan instead of its text.
    """
    canonical_docs = select_id_and_text(docs).select(
        "doc_id", _canonicalize_lines(F.col("text")).alias("lines")
    )
    texts_by_scope = F.array(
        F.array("lines"), F.split("lines", "\n\n"), F.split("lines", "\n")
    )
    digests = canonical_docs.select(
        "doc_id",
        F.transform(texts_by_scope, lambda texts: F.transform(texts, _digest)).alias(
            "digests"
        ),
    )
    doc_digest = F.col("digests")[0][0].alias("canonical_sha256")
    digests_by_scope = digests.select(
        "doc_id", doc_digest, F.posexplode_outer("digests").alias("scope", "digests")
    )
    lookups = digests_by_scope.select(
        "doc_id", "canonical_sha256", "scope", F.explode("digests").alias("digest")
    )
    joined = lookups.join(
        broadcast_if_small(_catalog_digests(catalog)), "digest", "left"
    )
    match = F.when(F.col("license_id").isNotNull(), F.struct("scope", "license_id"))
    matches = joined.groupBy("doc_id", "canonical_sha256").agg(
        F.array_sort(F.collect_set(match)).alias("matches")
    )
    best_match = F.get("matches", 0)
    return matches.select(
        "doc_id",
        "canonical_sha256",
        F.array_sort(F.array_distinct("matches.license_id")).alias("licenses"),
        best_match["license_id"].alias("license_id"),
        F.get(F.lit(list(SCOPES)), best_match["scope"]).alias("scope"),
    )
