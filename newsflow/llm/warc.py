"""Web archives: write pages as WARC records, and read archives of any size back.

Reading starts at every place that looks like a record, in parallel. A place
names its successor: its own offset plus the lengths in its header. The magic
string may also stand inside a payload, so a place counts only if the chain of
successors from the start of its file reaches it. Places that follow each other
without a gap form runs; the chain over runs is then followed by pointer
jumping, whose rounds grow with the logarithm of the number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import written

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
SMALL = 1000
_RECORD_ID = r"<urn:page:(-?\d+)>"


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
             for name, value in fields]
    return F.concat(F.lit(MAGIC), *lines, F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of page_id, url and html to a new folder of archives.

    Of rows with equal payloads of ``SMALL`` bytes or more, that with the largest
    page_id holds the payload; the others refer to it. Null html is an empty
    payload; line breaks in a url become spaces; a null url or page_id leaves its
    field out.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    # A small table of its own, whose known size lets Spark choose the join.
    shared = written(rows.where(F.col("bytes") >= SMALL).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "warc_shared")
    rows = rows.join(shared.withColumnRenamed("digest", "same"),
                     (F.col("digest") == F.col("same")) & (F.col("bytes") >= SMALL), "left")
    revisit = F.coalesce(F.col("holder") != F.col("page_id"), F.lit(False))
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "holder"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    rows.select(F.concat(header, body)).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every magic string; ``seq`` rises along each block of a file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value")


def _payload(value: str, start: str, length: str) -> Column:
    return F.substr(F.col(value).cast("binary"), F.col(start) + 1, F.col(length).cast("int"))


def candidates(pieces: DataFrame) -> DataFrame:
    """Every place with the magic string, with ``at`` (bytes before it), its successor ``next``,
    its header, and the digest of its payload unless another magic string cuts that.

    A place without a usable length has no successor.
    """
    length = F.regexp_extract("head", r"(?im)^Content-Length: *(\d+)\r?$", 1).try_cast("bigint")
    rows = (pieces.select("file", "block", "seq", "value", F.substring_index("value", END, 1).alias("head"))
            .select("*", F.octet_length("value").cast("bigint").alias("size"), length.alias("length"),
                    (F.octet_length("head") + len(END)).alias("start")))
    rows = rows.select("file", "block", "seq", "size", "start", "length", "head", F.when(
        F.col("start") + F.col("length") <= F.col("size"), F.sha1(_payload("value", "start", "length"))).alias("digest"))
    rows = written(rows, "warc_candidates")
    before = Window.partitionBy("file").orderBy("block", "seq").rowsBetween(Window.unboundedPreceding, -1)
    at = F.sum(F.col("size") + len(MAGIC)).over(before) - len(MAGIC)
    return (rows.select("*", at.alias("at")).where("at is not null")
            .select("*", (F.col("at") + len(MAGIC) + F.col("start") + F.col("length") + len(END)).alias("next")))


def _runs(places: DataFrame) -> DataFrame:
    """Places with ``run``: a run begins where the place before does not lead to it, or another one jumps to it."""
    order = Window.partitionBy("file").orderBy("at")
    jumps = (places.select("file", "next", F.lead("at").over(order).alias("following"))
             .where("next is not null and not (next <=> following)")
             .select("file", F.col("next").alias("at"), F.lit(True).alias("jumped")).distinct())
    marked = places.join(jumps, ["file", "at"], "left")
    begins = F.coalesce(F.lag("next").over(order) != F.col("at"), F.lit(True)) | F.col("jumped").isNotNull()
    return (marked.select("*", begins.alias("begins"))
            .select("*", F.sum(F.col("begins").cast("long")).over(order).alias("run")).drop("jumped", "begins"))


def reachable(places: DataFrame) -> DataFrame:
    """The places that the chain from the start of their file passes."""
    rows = written(_runs(places), "warc_runs")
    runs = rows.groupBy("file", "run").agg(F.min("at").alias("first"), F.max_by("next", "at").alias("next"))
    jump = (runs.select("file", "run", F.col("next").alias("first"))
            .join(runs.select("file", "first", F.col("run").alias("to")), ["file", "first"])
            .select("file", "run", "to").checkpoint())
    reached = runs.where("first = 0").select("file", "run").checkpoint()
    while not jump.isEmpty():
        further = reached.join(jump, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = reached.union(further).distinct().checkpoint()
        jump = (jump.withColumnRenamed("to", "via")
                .join(jump.select("file", F.col("run").alias("via"), "to"), ["file", "via"])
                .select("file", "run", "to").checkpoint())
    return rows.join(reached, ["file", "run"], "left_semi")


def _digest_of_cut(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """(file, at, whole_digest) of the records whose payload holds magic strings, put together again."""
    cut = records.where("digest is null and length is not null").select("file", "at", "start", "length", "next")
    if cut.isEmpty():
        return cut.select("file", "at", F.lit(None).cast("string").alias("whole_digest"))
    # Only files with such records are read again. Their pieces are stored, as each reading may split the files
    # otherwise and number the pieces anew; a place in a file stays the same.
    pieces = written(_pieces(spark, path).join(cut.select("file").distinct(), "file", "left_semi"), "warc_pieces")
    places = candidates(pieces)
    order = Window.partitionBy("file").orderBy("at")
    starts = cut.select("file", "at", F.struct("at", "start", "length", "next").alias("own"))
    parts = (places.join(starts, ["file", "at"], "left")
             .select("*", F.last("own", ignorenulls=True).over(order).alias("owner"))
             .where("at < owner.next").select("file", "block", "seq", "at", "owner"))
    texts = pieces.join(parts, ["file", "block", "seq"]).groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    return (texts.select("file", F.col("owner.at").alias("at"), F.col("owner.start").alias("start"),
                         F.col("owner.length").alias("length"), F.array_join("parts.value", MAGIC).alias("text"))
            .select("file", "at", F.sha1(_payload("text", "start", "length")).alias("whole_digest")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a folder of archives, revisits resolved.

    page_id, record_type, payload_bytes and payload_digest (of the payload that
    a revisit refers to), refers_to and url. Text between records, records cut
    short and places that no chain reaches are left out. An empty folder gives no rows.
    """
    records = reachable(candidates(_pieces(spark, path)))
    whole = records.join(_digest_of_cut(spark, path, records), ["file", "at"], "left")

    def field(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *{pattern}\r?$", 1), F.lit(""))

    rows = whole.select(
        field("WARC-Record-ID", _RECORD_ID).cast("bigint").alias("page_id"),
        field("WARC-Type", r"(\S+)").alias("record_type"),
        field("WARC-Target-URI", "(.*?)").alias("url"),
        F.col("length").alias("payload_bytes"), F.coalesce("digest", "whole_digest").alias("payload_digest"),
        field("WARC-Refers-To", _RECORD_ID).cast("bigint").alias("refers_to")).where("payload_digest is not null")
    rows = written(rows, "warc_records")
    held = rows.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max(F.struct("payload_bytes", "payload_digest")).alias("held"))
    revisits = (rows.where("refers_to is not null").drop("payload_bytes", "payload_digest")
                .join(held, "refers_to", "left").select("*", "held.*").drop("held"))
    return rows.where("refers_to is null").unionByName(revisits)
