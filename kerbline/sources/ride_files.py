"""Read gzip or plain-text ride files as rows of `file_name` and `value`.

Gzip is not splittable, so a large file may be delivered as part files: all files in a folder
`file=<URL-encoded name>` form one logical file of that name. Unsplit files can be stored alongside.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    replace,
    substr,
    substring_index,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from kerbline.cluster import get_core_count
from kerbline.operators.joins import join_lookup
from kerbline.sources.feeds import file_stream, to_stream_path
from kerbline.sources.tables import read_table, spread
from kerbline.storage.paths import SharedPath

PARTS_PER_CORE = 16
MIN_PART_LINES, MAX_PART_LINES = 20_000, 2_000_000
# Spark's placeholder in folder names for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_ride_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from one ride file, or from all files in a folder or matching a glob."""
    return spread(
        _read_lines(spark.read.option("recursiveFileLookup", True), path), path
    )


def read_ride_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from ride files as they arrive.

    A batch may be a single large gzip file, so lines are repartitioned to parse them on all cores.
    """
    lines = _read_lines(
        file_stream(spark, files_per_batch), to_stream_path(spark, path)
    )
    return lines.repartition(get_core_count(spark))


def _read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    # The URL-encoded name is escaped twice more: as a partition value and as part of a URI.
    encoded_name = _percent_decode(
        _percent_decode(substr(folder, lit(len("file=") + 1)))
    )
    file_name = (
        when(folder == f"file={_HIVE_DEFAULT_PARTITION}", "")
        .when(
            folder.startswith("file="),
            coalesce(try_url_decode(encoded_name), encoded_name),
        )
        .otherwise(_percent_decode(col("_metadata.file_name")))
    )
    lines = reader.schema("value string").option("lineSep", "\n").text(path)
    return lines.select(file_name.alias("file_name"), "value")


def _percent_decode(name: Column) -> Column:
    """Percent-decode `name`, preserving plus signs. Return it unchanged if decoding fails."""
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def write_ride_files(lines: DataFrame, folder: str) -> None:
    """Write rows of `file_name` and `value` to a new folder as gzip part files.

    A file that holds much of the input is salted into enough parts to use every core. Line feeds
    within a value are replaced with spaces, so that each row is written as a single line.
    """
    cores = get_core_count(lines.sparkSession)
    total_lines = lines.count()
    lines_per_part = min(
        max(total_lines // (PARTS_PER_CORE * cores), MIN_PART_LINES), MAX_PART_LINES
    )
    salt = lit(0)
    if total_lines > cores * lines_per_part:
        part_counts = lines.groupBy("file_name").agg(
            ceil(count("*") / lines_per_part).alias("parts")
        )
        salt = pmod(xxhash64(*lines.columns), col("parts"))
        lines = join_lookup(
            lines, part_counts.where(col("parts") > 2), ["file_name"], "left"
        )
    rebalanced = (
        lines.withColumn("share", salt)
        .hint("rebalance", "file_name", "share")
        .select(
            url_encode("file_name").alias("file"),
            replace(col("value"), lit("\n"), lit(" ")).alias("value"),
        )
    )
    options = {"maxRecordsPerFile": lines_per_part, "zlib.compress.level": "BEST_SPEED"}
    rebalanced.write.partitionBy("file").options(**options).text(
        folder, compression="gzip"
    )


def unpack_archive(spark: SparkSession, tables: str, folder: SharedPath) -> str:
    """Restore the depots' ride files from the `ride_lines` archive table to a new folder."""
    write_ride_files(read_table(spark, tables, "ride_lines"), str(folder))
    return str(folder)
