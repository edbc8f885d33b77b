"""Licence detection by hashing canonicalised text, using only native Spark expressions.

Canonicalisation removes differences between copies of the same licence: case, whitespace, punctuation, comment
markers, list numbers, copyright lines and spelling variants. The digest of the full text is looked up in a catalogue
of known licences. Each paragraph and line is looked up in the same way, to detect notices embedded in other content.
Any other change in wording, such as an added "not", prevents a match.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    lit,
    lower,
    posexplode_outer,
    printf,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from hazeline.llm.corpus import read_corpus_table, row_key, sanitise_text
from hazeline.llm.licence_texts import (
    NOTICES,
    build_licence_texts,
    build_licence_aliases,
)
from hazeline.llm.stages import store
from hazeline.operators.joins import join_lookup

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]*"
# Line wrapping can put "copyright notice" or "copyright holders" at the start of a licence line; keep those lines.
_COPYRIGHT_CLAIM = r"(?:copyright\b(?![\s,]*(?:notice|holder|owner|law|interest|licen[cs]e|and\b))|\(c\) *\d{4}|©)"
COPYRIGHT_LINE = (
    rf"{_LINE_START}{_COPYRIGHT_CLAIM}.*(?:\n[^\p{{L}}\p{{N}}]*all rights reserved)?"
)
LIST_NUMBER = rf"{_LINE_START}(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)] (?!\d)"
NON_WORD_CHARS = r"[^a-z\n\p{L}\p{N}]+"

# Maps spelling variants to their canonical form. Applied after spaces and hyphens have been removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def canonicalise_lines(text: Column) -> Column:
    """Canonicalise text, preserving line breaks."""
    text = replace(lower(text), lit("&"), lit("and"))
    for pattern in (COPYRIGHT_LINE, LIST_NUMBER, NON_WORD_CHARS):
        text = regexp_replace(text, pattern, "")
    return text


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 of any segment of `canonicalise_lines` output, ignoring line breaks and spelling variants."""
    text = replace(lines, lit("\n"), lit(""))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return sha2(text, 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as rows of `licence` identifier and reference `text`."""

    def to_dataframe(texts: dict[str, list[str]]) -> DataFrame:
        entries = explode(
            from_json(lit(json.dumps(texts)), "map<string, array<string>>")
        )
        return (
            spark.range(1)
            .select(entries)
            .select(col("key").alias("licence"), explode("value").alias("text"))
        )

    notices = to_dataframe(build_licence_aliases()).withColumn(
        "notice", explode(lit(NOTICES))
    )
    return to_dataframe(build_licence_texts()).union(
        notices.select("licence", printf("notice", "text"))
    )


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table with one `licence` per `digest`, taking the first by name if several share a digest."""
    texts = catalogue.select(
        col("licence").cast("string"),
        canonicalise_lines(sanitise_text()).alias("lines"),
    )
    digests = texts.groupBy(canonical_digest(col("lines")).alias("digest")).agg(
        F.min("licence").alias("licence")
    )
    return digests.filter("licence IS NOT NULL AND digest != sha2('', 256)")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licences and return one row per document: doc_id, canonical_sha256, text_licence and licences.

    `text_licence` is the licence matching the full text, or null. `licences` is the sorted list of licences matching
    the full text, a paragraph or a line. `catalogue` has `licence` and `text` columns and defaults to `known_licences`;
    rows with a null licence or empty canonical text are ignored. Null or empty documents match no licence. Rows with
    the same id and text are deduplicated.
    """
    lookup = store(
        licence_digests(
            known_licences(docs.sparkSession) if catalogue is None else catalogue
        ),
        "licences",
    )
    lines = col("lines")
    segments = array_distinct(
        concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    )
    texts = docs.select(row_key(), canonicalise_lines(sanitise_text()).alias("lines"))
    texts = texts.select("row_key", posexplode_outer(segments).alias("number", "lines"))
    digests = texts.select(
        "row_key",
        (col("number") == 0).alias("entire"),
        canonical_digest(lines).alias("digest"),
    )
    joined = join_lookup(digests, lookup, ["digest"], "left").filter(
        "entire OR licence IS NOT NULL"
    )
    per_document = joined.groupBy("row_key").agg(
        F.max(when(col("entire"), col("digest"))).alias("canonical_sha256"),
        F.max(when(col("entire"), col("licence"))).alias("text_licence"),
        sort_array(collect_set("licence")).alias("licences"),
    )
    return per_document.select("row_key.doc_id", *per_document.columns[1:])


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document in the corpus for full-text and embedded licence matches."""
    return scan_licences(read_corpus_table(spark, data_dir))
