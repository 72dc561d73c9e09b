"""The CSV feed: a folder of small files, each with a header and one reading per line.

Fields are matched by position, not by header name. Missing or unparseable values become null and
the rest of the line is kept, so a malformed file does not fail the job. Lines end in LF or CRLF.
Blank lines (empty or only spaces) are skipped, as is the header, a file's first non-blank line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse.functions.clock import to_epoch_seconds, timestamp_to_ntz
from wardpulse.session import bind_to_session, create_isolated_session
from wardpulse.settings import LIVE, Pace
from wardpulse.sources import folders
from wardpulse.sources.file_streams import watch
from wardpulse.sources.schemas import FEED_FIELDS, FEED_SCHEMA
from wardpulse.sources.text_files import write_text_files

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
_FOLDER_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark's CSV parser fails on lines with more fields than this, such as a backlog with missing line
# endings. Such lines are truncated to ten fields, plus one so they are still flagged as malformed.
_MAX_PARSED_FIELDS = 20_480
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,]*+'
_LEADING_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(FEED_FIELDS)}}}"
)

# Name format for numbered feed files, and a regex that extracts the last number in any file name.
_FILE_NAME_FORMAT = "batch_%05d.csv"
_FILE_NUMBER_PATTERN = r"((?<=_)-\d+|\d+)\D*$"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a feed folder, returning ``file_id`` and the ten feed fields."""
    return _lines(spark.read.text(folder, **_FOLDER_OPTIONS)).select(
        "file_id", *FEED_FIELDS
    )


def stream_feed(
    spark: SparkSession, folder: str, pace: Pace = LIVE, *, decompress: bool = True
) -> DataFrame:
    """Stream records from a feed folder as files arrive.

    Returns ``file_id``, the ten feed fields, ``received_at`` (the file's modification time) and
    ``malformed_line`` (the raw line, if it does not match the schema). The folder is created if
    it does not exist.

    Set ``decompress=False`` for faster reads if no files are compressed: Spark's text reader
    copies the whole Hadoop configuration for each file, while its binary reader does not.
    """
    folders.create(spark, folder)
    # Spark's defaults assume large files: each trigger would use one listing task per file and one
    # read task per 32 files. A source keeps using the session that created it.
    small_file_conf = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    reader = watch(create_isolated_session(spark, small_file_conf), pace)
    if decompress:
        return bind_to_session(spark, _lines(reader.text(folder, **_FOLDER_OPTIONS)))
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return bind_to_session(spark, _lines(files, "content"))


def restore_feed(
    archive: DataFrame, folder: str, subfolder: Column | None = None
) -> DataFrame:
    """Restore feed files from archive rows (``file_id``, ``dropped_at``, ``csv_text``).

    Rows with the same ``file_id`` are duplicates and produce one file. Returns file IDs and names.
    """
    file_name = feed_file_name(F.col("file_id"))
    if subfolder is not None:
        file_name = F.concat_ws("/", subfolder, file_name)
    # Clamp to the epoch, because file streams skip files with a modification time before 1970.
    modified_seconds = F.greatest(to_epoch_seconds(F.col("dropped_at")), F.lit(0))
    files = archive.select(
        "file_id",
        file_name.alias("file_name"),
        F.col("csv_text").alias("text"),
        (modified_seconds * 1000).alias("modified_ms"),
    )
    return write_text_files(files, folder).distinct()


def feed_file_name(file_id: Column) -> Column:
    """Return the feed file name for a file ID."""
    return F.format_string(_FILE_NAME_FORMAT, file_id)


def non_blank_lines(text: Column | str) -> Column:
    """Split text on line endings, dropping lines that are empty or only spaces."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line: F.ltrim(line) != "")


def parse_feed_line(line: Column) -> Column:
    """Parse a line into a struct of the ten feed fields and ``misfit`` (null unless malformed)."""
    is_short = F.octet_length(line) < _MAX_PARSED_FIELDS
    truncated = F.when(is_short, line).otherwise(
        F.regexp_extract(line, _LEADING_FIELDS_PATTERN, 0)
    )
    options = {**_DIALECT, "columnNameOfCorruptRecord": "misfit"}
    return F.from_csv(truncated, f"{FEED_SCHEMA}, misfit string", options)


def has_line_break() -> Column:
    """Return whether any string field has a line break that ``format_feed_line`` would replace."""
    string_cols = (name for name, dtype in FEED_FIELDS.items() if dtype == "string")
    return F.concat_ws("", *string_cols).rlike(r"[\r\n]")


def format_feed_line() -> Column:
    """Format the ten feed fields as one CSV line, replacing embedded line breaks with spaces."""
    fields = (
        _replace_line_breaks(name).alias(name) if dtype == "string" else F.col(name)
        for name, dtype in FEED_FIELDS.items()
    )
    return F.to_csv(F.struct(*fields), _DIALECT)


def _replace_line_breaks(column: str) -> Column:
    space = F.lit(" ")
    return F.replace(F.replace(column, F.lit("\r"), space), F.lit("\n"), space)


def _lines(files: DataFrame, content_col: str = "value") -> DataFrame:
    file_number = F.regexp_extract(
        F.col("_metadata.file_name"), _FILE_NUMBER_PATTERN, 1
    )
    return (
        files.select(
            file_number.try_cast("bigint").alias("file_id"),
            timestamp_to_ntz("_metadata.file_modification_time").alias("received_at"),
            F.col(content_col).cast("string").alias("value"),
        )
        .select("*", F.posexplode(non_blank_lines("value")).alias("place", "line"))
        .filter("place > 0")
        # Use a generator so each line is parsed once, however many filters reference the result.
        .select("*", F.inline(F.array(parse_feed_line(F.col("line")))))
        .withColumn(
            "malformed_line", F.when(F.col("misfit").isNotNull(), F.col("line"))
        )
        .select("file_id", *FEED_FIELDS, "malformed_line", "received_at")
    )
