"""Ready-to-run queries of the text operators; each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import (
    archives, crosstok, decontamination, katz, language, lines, neighbours, quality, sharding, similar, urlrules,
    wordbpe,
)
from epiframe.llm.common import cut, id_bucket, read_table
from epiframe.session import new_output_dir


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.classify(read_table(spark, folder, "documents"), labels, train_on=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, folder: str, arc_version: int = 1) -> DataFrame:
    """Archive every page in the legacy format, convert the archives to WARC files and report what these hold.

    Pages carry no fetch date or server address, so the archives hold the format's
    blank (``-``) and the epoch for them. The page's id travels as an HTTP header.
    """
    pages = read_table(spark, folder, "pages")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    known = F.concat(F.lit("X-Page-Id: "), F.col("page_id").cast("string"), F.lit("\r\n"))
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), F.coalesce(known, F.lit("")),
        F.lit("Content-Length: "), F.length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    legacy, modern = new_output_dir(spark, "arc"), new_output_dir(spark, "warc")
    archives.write_arc(
        pages.select(
            "url", F.lit(None).cast("string").alias("ip"), F.lit("19700101000000").alias("date"),
            F.lit("text/html").alias("content_type"), F.concat(head.cast("binary"), payload).alias("body"),
        ),
        legacy,
        arc_version,
    )
    page_id = archives.http_header(F.col("http_head"), "X-Page-Id").cast("bigint")
    archives.write_warc(archives.mark_revisits(archives.convert_arc(spark, legacy), rank=page_id), modern)
    found = cut(
        archives.measure_payloads(archives.read_warc(spark, modern)).select(
            page_id.alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), "record_id", "refers_to",
        )
    )
    kept = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("refers_to_page")
    )
    again = found.where("record_type = 'revisit'").join(kept, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    first = found.where("record_type = 'response'").select(*columns, F.lit(None).cast("bigint").alias("refers_to"))
    return first.unionByName(again.select(*columns, F.col("refers_to_page").alias("refers_to")))


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Put every document into a shard so that equal texts meet and row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = cut(
        read_table(spark, folder, "documents").select(
            F.monotonically_increasing_id().alias("node"), "doc_id",
            (F.length(text).cast("bigint") + 16).alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    links = sharding.links_between_equals(docs, "text_hash", "text_crc32", "size")
    placed = cut(sharding.propagate(docs, links, shards))
    return docs.join(sharding.even_out(placed, shards), "node").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the digest of its text without the lines that many documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, each with the passage and its number of edits."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document; links join texts whose five-word runs agree by 0.8 or more."""
    return similar.similar_documents(read_table(spark, folder, "documents"))


def round_trip_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and report the number of tokens and the digests of both."""
    vocabulary = wordbpe.read_vocabulary()
    encoded = wordbpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return wordbpe.decode(encoded, vocabulary, packed="id_bytes").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a backoff model learnt from six sevenths of them."""
    held_out = id_bucket(F.col("doc_id"), 7) == 2
    scored = katz.score_texts(read_table(spark, folder, "documents"), taught=~held_out)
    return scored.select("doc_id", (~F.col("taught")).alias("held_out"), *scored.columns[2:])


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), every=20)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and every page, each row with either ``doc_id`` or ``page_id``.

    Documents have their text and source; pages also have a declared language and an
    address suffix. The documents' own language labels teach the text model only.
    """
    docs = read_table(spark, folder, "documents")
    pages = read_table(spark, folder, "pages")
    host = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]+)", 1)
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-zA-Z]+)""", 1))
    rows = docs.select(
        "doc_id", F.lit(None).cast("bigint").alias("page_id"), "text", F.lit(False).alias("is_html"),
        F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"), F.lit(None).cast("string").alias("declared"),
    ).unionByName(
        pages.select(
            F.lit(None).cast("bigint").alias("doc_id"), "page_id", F.col("html").alias("text"), F.lit(True).alias("is_html"),
            F.nullif(host, F.lit("")).alias("host"), F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"),
            F.nullif(declared, F.lit("")).alias("declared"),
        )
    )
    found = language.identify(rows, docs, markup="is_html")
    return found.select("doc_id", "page_id", "lang", "probability")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address under a short list of allow and block rules."""
    rules = spark.sql(
        """
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)
        """
    )
    return urlrules.judge(read_table(spark, folder, "pages").select("page_id", "url"), rules)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, with a digest of the groups of tokens."""

    def digest(groups):
        return F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))

    aligned = crosstok.align_documents(read_table(spark, folder, "documents"), groups_as=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
