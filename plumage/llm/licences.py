"""Licence scan by canonical digests.

A text and every known licence are brought to one canonical form by the same
Spark expressions: lower case, no copyright statements, headings, item numbers or punctuation, one
spelling for equivalent words, single spaces.  Entire texts are then looked up by the
SHA-256 digest of that form.  Since many documents carry a licence as a line
of its own, each line is looked up as an entire text too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.licence_texts import KNOWN_LICENCES

# After "copyright" these words go on with a sentence of the licence; any others name a year or a holder.
SENTENCE_WORDS = (
    r"notices?|holders?|owners?|ownership|laws?|licen[cs]es?|interests?|permissions?|statements?|disclaimers?|treaty|"
    r"treaties|protection|status|doctrines|resulting|and|or|of|on|in|to|for|if|is|are|as|the (?:software|library|program|work)"
)
YEAR = r"[\[<{]?(?:\d{4}|yyyy|year)\b"
# "(c)" also numbers clauses, so it needs a year or has to stand in a short paragraph of its own.
COPYRIGHT_LINE = (
    r"(?m)^[ \t/*#;.-]*(?:"
    rf"copyright[ \t:,]*(?:\(c\)|©|{YEAR})|copyright[ \t:]+(?!(?:{SENTENCE_WORDS})\b)\S|"
    rf"©|\(c\)[ \t]*(?:copyright[ \t]|{YEAR})|\(c\)[^\n]*\b(?:19|20)\d\d\b|"
    r"\(c\)[^\n]{1,60}(?=\r?\n[ \t/*#;.-]*(?:\r?\n|all rights reserved)|\s*\z)|"
    r"all rights reserved)[^\n]*$"
)
# A heading such as "The MIT License (MIT)" on the first line; many copies go without.
TITLE = (
    r"\A[\s/*#;=-]*(?:the[ \t]+)?(?:(?:mit|expat|x11|isc|0?bsd|freebsd|zero|\d-clause|new|simplified|modified|revised|original)"
    r"[ \t\"'(),/-]+){1,5}licen[cs]e(?:[ \t]*\([^)\n]{1,40}\))?[ \t:.*/#]*(?=\n)"
)
# The number of a list item, which other copies write as a bullet.  It follows the end of a phrase, wherever lines break.
ITEM_NUMBER = r"([.;:,]|\b(?:and|or))([\s/*#;-]+)\(?\d{1,2}[.)](?=\s)"
# Spellings that licence matching treats as equal; the right one is used.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "https://": "http://",
    "&": " and ",
}
# The same for phrases, which a line may end within; the gap goes behind or stays.
GAP = r"([\s/*#;-]+)"
EQUIVALENT_PHRASES = {
    rf"sub{GAP}(license\w*)": "sub$2$1",
    rf"non{GAP}(commercial\w*)": "non$2$1",
    rf"per{GAP}(cent\w*)": "per$2$1",
    f"copyright{GAP}owner": "copyright$1holder",
}


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without the empty ones."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    out = F.regexp_replace(F.regexp_replace(out, TITLE, ""), ITEM_NUMBER, "$1$2")
    for spelling, used in EQUIVALENT.items():
        out = F.replace(out, F.lit(spelling), F.lit(used))
    for phrase, used in EQUIVALENT_PHRASES.items():
        out = F.regexp_replace(out, phrase, used)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(out, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def known_digests(known: DataFrame) -> DataFrame:
    """``(digest, size, licence)`` of licence texts given as ``licence`` and ``text``.

    Texts that are empty in canonical form are left out; of several licences
    with one digest the least name is used.
    """
    form = known.select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("form")).where("form != ''")
    return form.groupBy(F.sha2("form", 256).alias("digest")).agg(
        F.max(F.length("form")).alias("size"), F.min("licence").alias("licence")
    )


def default_licences(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")


def licence_matches(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, licence, scope, line, digest)`` for every licence found.

    ``scope`` is ``text`` when the whole document is the licence, with ``line``
    null, and ``line`` when one line is, with ``line`` its number among the
    document's canonical lines, from 0.  A one-line document that is a licence
    is reported as ``text`` only.  Null and empty texts match nothing, and an empty
    table gives no rows; repeated documents are reported each.  Texts of any length are scanned
    in full; other columns are not read.

    Only texts and lines exactly as long as some known text are digested, which
    skips no match.
    """
    spark = documents.sparkSession
    digests = known_digests(default_licences(spark) if known is None else known)
    sizes = [x["size"] for x in digests.select("size").distinct().collect()]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit(None).cast("int").alias("line"), F.array_join("lines", " ").alias("form"))
    single = F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array().cast("array<string>"))
    units = F.concat(F.array(whole), F.transform(single, lambda x, i: F.struct(i.alias("line"), x.alias("form"))))
    fitting = F.filter(units, lambda u: F.length(u["form"]).isin(sizes))
    found = rows.select("doc_id", F.inline(fitting))
    return found.withColumn("digest", F.sha2("form", 256)).join(digests.select("digest", "licence"), "digest").select(
        "doc_id", "licence", F.when(F.col("line").isNull(), "text").otherwise("line").alias("scope"), "line", "digest"
    )
