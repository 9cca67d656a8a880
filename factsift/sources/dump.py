"""Reading articles dumps: parsed page tables, XML dump files and XML chunks.

Every reader yields the same page columns, so filters and extraction do not
care where pages came from. Pages that are not well-formed XML are kept apart
(``quarantine``) with their file name instead of failing the job or vanishing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from factsift.session import settle

# Explicit schema of one <page> element; nothing is inferred from the data.
PAGE_SCHEMA = (
    "title string, ns int, id bigint, redirect struct<_title: string>, "
    "revision struct<id: bigint, parentid: bigint, timestamp: timestamp, "
    "contributor struct<id: bigint, username: string, ip: string>, "
    "minor string, comment string, model string, format string, "
    "text struct<_VALUE: string, _bytes: bigint>, sha1 string>"
)

_CORRUPT = "_corrupt_record"
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "ignoreSurroundingSpaces": "false",
}


class DumpPages(NamedTuple):
    """Pages read from dump files: the good ones and the quarantined ones."""

    pages: DataFrame  # file_name, id, ns, title, redirect, revision
    quarantine: DataFrame  # file_name, chunk_id, reason, xml


def articles(pages: DataFrame) -> DataFrame:
    """Project pages to articles: ``page_id``, ``title`` and the revision text.

    Only the three needed leaves are read from a Parquet scan (nested schema
    pruning); values are unchanged and copies are kept.
    """
    return pages.select(
        F.col("id").alias("page_id"),
        F.col("title"),
        F.col("revision.text._VALUE").alias("text"),
    )


def read_dump_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a parsed dump (one row per ``page`` element) from Parquet."""
    return spark.read.parquet(path)


def _border_texts(chunks: DataFrame) -> DataFrame:
    """What lies between the last page start of one chunk and the first of a later one.

    Such a text may hold a page, or a tag, that crosses chunk borders. Whole
    pages stay in their chunks; only these remainders are brought together, a
    few chunks at a time. Returns file_name, border (its number in the file),
    chunk_id (where it starts) and text.
    """
    pieces = F.split("xml", "<page>", -1)
    last = F.element_at(pieces, -1)
    closed_at = F.instr(last, "</page>")
    behind = F.when(closed_at > 0, last.substr(closed_at + 7, F.length(last))).otherwise(F.concat(F.lit("<page>"), last))
    head = F.struct(F.lit(0).alias("opens"), pieces[0].alias("text"))
    tail = F.struct(F.lit(1).alias("opens"), behind.alias("text"))
    parts = chunks.select(
        "file_name", "chunk_id", F.inline(F.when(F.size(pieces) > 1, F.array(head, tail)).otherwise(F.array(head)))
    )
    in_file = Window.partitionBy("file_name").orderBy("chunk_id", "opens")
    numbered = parts.withColumn("border", F.sum("opens").over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    ordered = F.array_sort(F.collect_list(F.struct("chunk_id", "opens", "text")))
    return numbered.groupBy("file_name", "border").agg(
        F.min("chunk_id").alias("chunk_id"), F.array_join(F.transform(ordered, lambda x: x["text"]), "").alias("text")
    )


def _page_texts(chunks: DataFrame) -> DataFrame:
    """Every page element started in the chunks' files, from behind its opening tag."""
    pieces = F.split("xml", "<page>", -1)
    inside = F.slice(pieces, 2, F.size(pieces))
    whole = F.when(F.instr(F.element_at(pieces, -1), "</page>") > 0, inside).otherwise(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0)))
    )
    crossing = F.split("text", "<page>", -1)
    return chunks.select("file_name", "chunk_id", F.explode(whole).alias("piece")).unionByName(
        _border_texts(chunks).select(
            "file_name", "chunk_id", F.explode(F.slice(crossing, 2, F.size(crossing))).alias("piece")
        )
    )


def _parse(pieces: DataFrame) -> DataFrame:
    """Parse page elements (file_name, chunk_id, piece), each once: file_name, chunk_id, reason, page, xml.

    ``reason`` is NULL for a good page. The parsed page comes out of a
    generator, so no later filter makes Spark parse it again.
    """
    closed = F.instr("piece", "</page>") > 0
    element = F.concat(F.lit("<page>"), F.substring_index("piece", "</page>", 1), F.lit("</page>"))
    page = F.when(closed, F.from_xml(element, PAGE_SCHEMA + f", {_CORRUPT} string", _XML_OPTIONS))
    parsed = pieces.select("file_name", "chunk_id", "piece", F.explode(F.array(page)).alias("page"))
    reason = (
        F.when(~closed, F.lit("truncated page"))
        .when(F.col(f"page.{_CORRUPT}").isNotNull(), F.lit("malformed page"))
        .when(F.col("page.id").isNull(), F.lit("page without id"))
    )
    xml = F.when(reason.isNotNull(), F.concat(F.lit("<page>"), F.col("piece")))
    return parsed.select("file_name", "chunk_id", reason.alias("reason"), "page", xml.alias("xml"))


def _split(parsed: DataFrame) -> DumpPages:
    pages = parsed.where("reason is null")
    return DumpPages(
        pages.select("file_name", "page.id", "page.ns", "page.title", "page.redirect", "page.revision"),
        parsed.where("reason is not null").select("file_name", "chunk_id", "reason", "xml"),
    )


def parse_page_chunks(chunks: DataFrame) -> DumpPages:
    """Parse dump chunks (``file_name``, ``chunk_id``, ``xml``) into pages.

    The chunks of a file join to the file in chunk_id order and may be cut
    anywhere. Every page element is parsed on its own with the explicit page
    schema, so the work spreads over all chunks of all files. A page element that
    is cut off or does not parse goes to quarantine with its file name. The
    parsed pages are written once, and both outputs read from them.
    """
    return _split(settle(_parse(_page_texts(chunks))))


def read_wiki_dump(spark: SparkSession, path: str) -> DumpPages:
    """Read XML dump files from a file or folder, whatever their names end in.

    Files are split for reading at page starts, so one large file is read by
    many tasks. Malformed and truncated pages are returned in ``quarantine``
    with their file name.
    """
    rows = spark.read.option("lineSep", "<page>").text(path)
    rows = rows.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("piece"))
    # Before the first page stands the header, the only part without a page end that names the root element.
    header = ~F.col("piece").contains("</page>") & F.col("piece").rlike("<mediawiki[ >]")
    return _split(settle(_parse(rows.where(~header).withColumn("chunk_id", F.lit(None).cast("bigint")))))


def dump_file_audit(chunks: DataFrame) -> DataFrame:
    """Per dump file: well-formed pages, broken pages and whether it is complete.

    A file is complete when it ends with ``</mediawiki>`` and optional white
    space, wherever its chunks are cut.
    """
    good = F.col("reason").isNull()
    counts = _parse(_page_texts(chunks)).groupBy("file_name").agg(
        F.count_if(good).alias("n_pages"), F.count_if(~good).alias("n_bad")
    )
    ends = _border_texts(chunks).groupBy("file_name").agg(
        F.max_by(F.col("text").rlike(r"</mediawiki>\s*$"), "border").alias("complete")
    )
    return ends.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        "complete",
    )


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Per dump file and reason: how many pages were set aside, and where.

    Counts and chunk-id bounds are aggregated (no lists), so a file with very
    many broken pages still yields one small row per reason.
    """
    return quarantine.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.min("chunk_id").alias("first_chunk_id"),
        F.max("chunk_id").alias("last_chunk_id"),
    )
