"""Write pages as web archive (WARC) files and audit replicas of an archive with hash trees.

A folder holds numbered files of records that lie one after another. An audit reads the
files of both replicas as they are stored, so it also sees damage between records and a cut
file end. A record's place is its file number and byte offset in one whole number, so places
order the archive. The leaves of the tree are ranges of 64 KiB: the hash of a range covers
the start, end and SHA-256 of each record that begins there. Each further level hashes up to
256 neighbouring ranges, up to one root. Two replicas are equal if their roots are; if not,
the audit goes down level by level and only looks below ranges whose hashes differ. Records
that are whole but moved, as behind a lost one, are no damage.

Files can be compressed; offsets are then those of the unpacked bytes, and records that damage
keeps from being unpacked are missing.

Defined results for odd input: null columns of a page become empty fields and bodies, and
line breaks within a URL become spaces; repeated pages are records of their own, with the
same record id; empty archives have no root and are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import materialize

#: Every record begins with this line; readers split files there.
FIRST_LINE = "WARC/1.1\r\n"
#: Bits of the offset within a file, of a leaf range, and of the ranges joined at each further level.
OFFSET_BITS, LEAF_BITS, LEVEL_BITS = 36, 16, 8
#: Files that the records of one input partition are written to at most; the last one takes the rest.
FILES_EACH = 128


def page_records(pages: DataFrame, records_per_file: int = 1000, captured: Column | None = None, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """WARC resource records of the pages: ``file``, ``row``, ``url`` and the ``record`` as text. ``captured`` is the time of capture, else now.

    Pages are numbered where they are read, so records need no shuffle to reach their files.
    """
    row = F.monotonically_increasing_id()  # the number of the partition above 33 bits, and that of the row in it
    file = F.shiftright(row, 33) * FILES_EACH + F.least(F.floor(row.bitwiseAND(2**33 - 1) / records_per_file), F.lit(FILES_EACH - 1))
    field = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    address = F.translate(field(url), "\r\n", "  ")
    digest = F.md5(F.concat_ws("|", field(key), field(url)))
    uuid = F.concat_ws("-", *(F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp() if captured is None else captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(F.lit(f"{FIRST_LINE}WARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(">\r\nWARC-Date: "), date, F.lit("\r\nWARC-Target-URI: "), address,
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(field(body)).cast("string"), F.lit("\r\n\r\n"), field(body), F.lit("\r\n\r\n"))
    return pages.select(file.alias("file"), row.alias("row"), F.col(url).alias("url"), record.alias("record"))


def write_archive(records: DataFrame, folder: str, compression: str = "none") -> None:
    """Write each ``file`` of the records as one WARC file below the new ``folder``, in the order of their rows.

    With the ``compression`` "gzip" an archive of web pages takes a fraction of the space.
    """
    lines = records.sortWithinPartitions("file", "row")
    # The text writer ends each row with a line feed, the last byte of a record.
    lines.select("file", F.expr("substring(record, 1, length(record) - 1)").alias("value")).write.partitionBy("file").option("lineSep", "\n").option("compression", compression).text(folder)


def read_fixity(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``start``, ``end``, ``place``, ``id`` and SHA-256 ``hash`` of each record in the files, and of any bytes before the first one.

    A damaged compressed file is read as far as it can be unpacked.
    """
    parts = (spark.read.option("lineSep", FIRST_LINE).option("ignoreCorruptFiles", True).option("recursiveFileLookup", True).text(folder)
             .select(F.regexp_extract("_metadata.file_path", r"/file=(\d+)/", 1).cast("long").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"), F.octet_length("value").cast("long").alias("n"),
                     F.regexp_extract("value", r"WARC-Record-ID: <([^>\r\n]*)>", 1).alias("id"), F.sha2(F.col("value").cast("binary"), 256).alias("hash")))
    upto = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("n") + len(FIRST_LINE)).over(upto) - len(FIRST_LINE)  # the part before the first record has no such line
    placed = parts.withColumn("end", end).withColumn("start", F.greatest(F.col("end") - F.col("n") - len(FIRST_LINE), F.lit(0))).where("end > 0")
    return placed.select("file", "start", "end", (F.shiftleft("file", OFFSET_BITS) + F.col("start")).alias("place"), "id", "hash")


def _joined(parts: Column) -> Column:
    return F.sha2(F.array_join(F.sort_array(F.collect_list(parts)), "\n"), 256)


def hash_tree(spark: SparkSession, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """The records' places and hashes, and the levels of the tree from the leaf ranges up to the root."""
    records = materialize(read_fixity(spark, folder), "fixity")
    entry = F.format_string("%020d %020d %s", "place", F.col("end"), "hash")
    levels = [materialize(records.groupBy(F.shiftright("place", LEAF_BITS).alias("node")).agg(_joined(entry).alias("hash")), "fixity")]
    while levels[-1].where("node != 0").limit(1).count():
        above = levels[-1].groupBy(F.shiftright("node", LEVEL_BITS).alias("node")).agg(_joined(F.format_string("%020d %s", "node", "hash")).alias("hash"))
        levels.append(materialize(above, "fixity"))
    return records, levels


def audit_replica(spark: SparkSession, archive: str, replica: str) -> DataFrame:
    """Damaged records of the folder ``replica``: ``file``, ``start``, ``end`` and ``fault``.

    A record is ``changed`` if the replica has other bytes under its id, ``missing`` if it has
    none, and ``extra`` if only the replica has it. Places are those in the archive, for extra
    records those in the replica.
    """
    (ours, levels), (theirs, replica_levels) = hash_tree(spark, archive), hash_tree(spark, replica)
    height = max(len(levels), len(replica_levels))
    suspects = None  # ranges of the level above whose hashes differ
    for level in range(height - 1, -1, -1):
        if level >= min(len(levels), len(replica_levels)):
            continue  # one archive has no such level
        nodes = [own[level] for own in (levels, replica_levels)]
        if suspects is not None:
            nodes = [n.withColumn("above", F.shiftright("node", LEVEL_BITS)).join(suspects, "above", "left_semi").drop("above") for n in nodes]
        suspects = materialize((nodes[0].join(nodes[1].withColumnRenamed("hash", "other"), "node", "full_outer")
                                 .where(~F.col("hash").eqNullSafe(F.col("other"))).select(F.col("node").alias("above"))), "fixity")
    below = [r.withColumn("above", F.shiftright("place", LEAF_BITS)).join(suspects, "above", "left_semi") for r in (ours, theirs)]
    # Equal records of a file are matched one to one, wherever they lie; the rest is damage.
    nth = lambda *by: F.row_number().over(Window.partitionBy("file", *by).orderBy("start"))
    one, other = (r.drop("above").withColumn("copy", nth("hash")) for r in below)
    lost, new = (a.join(b, ["file", "hash", "copy"], "left_anti").withColumn("nth", nth("id")).select("file", "id", "nth", F.struct("start", "end").alias(name))
                 for a, b, name in ((one, other, "ours"), (other, one, "theirs")))
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return lost.join(new, ["file", "id", "nth"], "full_outer").withColumn("at", F.coalesce("ours", "theirs")).select("file", "at.start", "at.end", fault.alias("fault"))
