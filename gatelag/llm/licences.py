"""Licence detection by matching digests of canonicalised text.

Canonicalisation lowercases the text, normalises spelling variants and keeps only letters and digits. It also
strips copyright lines, holder names within clauses, and list numbering. Matching therefore ignores differences
in line breaks, comment markers, quotes and copyright holders, but any other change of wording prevents a match.
"""

from __future__ import annotations

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm import workers
from gatelag.llm.known_licences import LONG_TEXT_DIGESTS, iter_known_texts
from gatelag.llm.words import WORD_CHARACTERS
from gatelag.operators.columns import literal_table
from gatelag.operators.lookup import Lookup

# Maps spellings and words that licences use interchangeably to their canonical form.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "agpl": "affero gpl",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_LINE_START_PATTERN = r"(?m)^[ \t#*/;!<>%-]*"
# Require a symbol or year after "copyright", since an ordinary line can start with "copyright notice".
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:]*(?:©|\(c\)|\d{4}|[<\[{]y)|\(c\)[ \t]*\d{4}|©)"
# Preserve a sentence that follows the copyright on the same line if it starts like a licence notice.
_NOTICE_AFTER_COPYRIGHT_PATTERN = rf"({_LINE_START_PATTERN}{_COPYRIGHT_PATTERN}.*?[.;])[ \t]+(licen[cs]e|released|distributed|available|this |content |spdx)"
_RIGHTS_RESERVED_PATTERN = r"(?:\n[^\pL\n]*all rights reserved[^\pL\n]*$)?"
_LIST_ITEM_PATTERN = r"(?:[1-9][.)]|\((?:[1-9]|[a-z])\))[ \t]"
# Phrases that surround the copyright holder's name in BSD-style licences.
_HOLDER_DELIMITERS = (
    ("neither the names? of", "nor the names"),
    ("this software is provided by", "as is"),
    ("in no event shall", "be liable"),
)
_HOLDER_PATTERNS = [
    rf"(?s)({before}).{{1,160}}?( {after})".replace(" ", "[^a-z0-9]+")
    for before, after in _HOLDER_DELIMITERS
]
_ASCII_SEPARATORS = (string.punctuation + " \t").encode()


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licences, file headers and one-line notices as rows of ``licence`` and ``text`` or ``digest``."""
    entries = [(name, text, None) for name, text in iter_known_texts()] + [
        (name, None, digest) for name, digest in LONG_TEXT_DIGESTS
    ]
    return literal_table(spark, entries, "licence string, text string, digest string")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one file per licence, such as the SPDX list, using file names as licence names."""
    licence_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        licence_name.alias("licence"), F.col("value").alias("text")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each document's canonical text ``digest``, matched ``licences`` and ``is_licence_text`` flag.

    Notices can be embedded in other text, so each complete paragraph and line is looked up as well as the
    full text. ``licences`` is sorted and includes every name under which the catalogue lists a matched text.
    If the full text matches a licence, any sample notices inside it are ignored. A text that is null or has
    no letters or digits gets the digest of the empty string and has no matches. Texts are never truncated,
    duplicate rows are collapsed, other columns are ignored, and empty input gives empty output.

    Each ``catalogue`` row has a ``licence`` and either its ``text`` or the ``digest`` that this function
    computes for that text. Only the matches and one row per document are shuffled.
    """
    canonical_df = _canonicalise(catalogue, "licence").select(
        "licence", _remove_line_breaks(F.col("text")).alias("text")
    )
    known_digests_df = canonical_df.filter("text != ''").select(
        "licence", F.sha2("text", 256).alias("digest")
    )
    if "digest" in catalogue.columns:
        known_digests_df = known_digests_df.union(
            catalogue.select("licence", "digest").dropna()
        )
    digest_lookup = Lookup.of(
        known_digests_df.groupBy("digest").agg(
            F.collect_set("licence").alias("licences")
        )
    )

    full_text = F.array(_remove_line_breaks(F.col("text")))
    paragraphs = F.when(
        F.contains("text", F.lit("\n\n")),
        F.transform(F.split("text", "\n\n"), _remove_line_breaks),
    )
    segments = F.concat(
        full_text, paragraphs.otherwise(F.array()), F.split("text", "\n")
    )
    segments_df = _canonicalise(docs, "doc_id").select(
        "doc_id", F.posexplode(segments).alias("place", "unit")
    )
    segments_df = segments_df.select(
        "doc_id",
        (F.col("place") == 0).alias("entire"),
        F.sha2("unit", 256).alias("digest"),
    )
    full_text_licences = F.any_value(F.when(F.col("entire"), F.col("licences")), True)
    matched_licences = F.coalesce(
        full_text_licences, F.array_distinct(F.flatten(F.collect_set("licences")))
    )
    return (
        digest_lookup.join(segments_df, ["digest"])
        .filter("entire OR licences IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("entire"), F.col("digest"))).alias("digest"),
            F.sort_array(matched_licences).alias("licences"),
            F.bool_or(F.col("entire") & F.col("licences").isNotNull()).alias(
                "is_licence_text"
            ),
        )
    )


def _canonicalise(df: DataFrame, key_col: str) -> DataFrame:
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return df.select(
        key_col,
        workers.make_text_udf(_canonicalise_lines, "string")(text).alias("text"),
    )


def _remove_line_breaks(text: Column) -> Column:
    return F.replace(text, F.lit("\n"))


def _canonicalise_lines(texts: pa.Array) -> pa.Array:
    """Canonicalise each text, preserving line breaks."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"\r\n?", "\n")
    texts = pc.replace_substring_regex(
        texts, _NOTICE_AFTER_COPYRIGHT_PATTERN, "\\1\n\\2"
    )
    texts = pc.replace_substring_regex(
        texts,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_PATTERN}.*{_RIGHTS_RESERVED_PATTERN}|{_LIST_ITEM_PATTERN})",
        "",
    )
    needs_normalising = pc.match_substring_regex(
        texts, "|".join([*EQUIVALENT_WORDS, "neither", "provided", "liable"])
    )
    normalised = texts.filter(needs_normalising)
    for holder_pattern in _HOLDER_PATTERNS:
        normalised = pc.replace_substring_regex(normalised, holder_pattern, r"\1\2")
    for variant, canonical in EQUIVALENT_WORDS.items():
        normalised = pc.replace_substring(normalised, variant, canonical)
    texts = pc.replace_with_mask(texts, needs_normalising, normalised).cast(pa.binary())
    # Strip ASCII separators with bytes.translate first, so the slower regex has very little left to replace.
    texts = pa.array(
        [text.translate(None, _ASCII_SEPARATORS) for text in texts.to_pylist()],
        pa.string(),
    )
    return pc.replace_substring_regex(texts, rf"[^{WORD_CHARACTERS}\n]+", "")
