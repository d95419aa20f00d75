"""Data sets stored in parts, such as months or hash buckets, that are replaced one by
one while others read.

Each part has two slots. New content goes to the slot that isn't in use; then one
small file, written last, says which slot of every part counts. Until it is there,
readers see the old content, so a job that stops half-way changes nothing and can
simply run again. A slot is only written again by the next change but one, which
leaves readers time to finish.

    <path>/data/store_slot=0/store_part=2020-01-01/part-....parquet
    <path>/state/turn=3/part-....parquet

Only one job at a time may change a data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvina.sources.tables import read_if_written

#: The last states are kept, for readers that are about to open one.
TURNS = 8
MAX_ROWS_PER_FILE = 30_000_000


def used_slots(spark: SparkSession, path: str) -> tuple[int, dict[str, int]]:
    """Number of the last change, 0 for none, and the slot in use for each part."""
    states = read_if_written(spark, f"{path}/state")
    last = states.agg(F.max("version")).first()[0] if states is not None else None
    if last is None:
        return 0, {}
    return last, {r.part: r.slot for r in states.where(F.col("version") == last).collect()}


def read_parts(spark: SparkSession, path: str, parts: list[str] | None = None) -> DataFrame | None:
    """The rows of a data set, or of some of its parts; None if it has none of them."""
    _, slots = used_slots(spark, path)
    folders = [f"{path}/data/store_slot={slot}/store_part={part}" for part, slot in sorted(slots.items())
               if parts is None or part in parts]
    return spark.read.option("recursiveFileLookup", True).parquet(*folders) if folders else None


def replace_parts(spark: SparkSession, rows: DataFrame, path: str, verify=None,
                  parts: list[str] | None = None) -> None:
    """Replace the parts that ``rows`` has, and leave all others.

    ``store_part`` names each row's part, as text. Rows are written in files of a size that
    Spark chooses or, with a column ``store_file``, one for each of its values. ``verify`` is
    called with the rows as written, before they count, and raises an error if they are
    wrong. ``parts`` saves looking for the parts."""
    version, slots = used_slots(spark, path)
    if parts is None:
        parts = [r[0] for r in rows.select("store_part").distinct().collect()]
    if not parts:
        return
    new = {part: 1 - slots.get(part, 1) for part in parts}
    second = [part for part, slot in new.items() if slot]
    place = [name for name in ("store_slot", "store_part", "store_file") if name in (*rows.columns, "store_slot")]
    rows = rows.withColumn("store_slot", F.col("store_part").isin(second).cast("int"))
    rows = (rows.repartition("store_part", "store_file") if "store_file" in place
            else rows.hint("rebalance", "store_part"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*place).parquet(f"{path}/data"))
    if verify:
        verify(spark.read.option("recursiveFileLookup", True).parquet(
            *[f"{path}/data/store_slot={slot}/store_part={part}" for part, slot in new.items()]))
    state = [(version + 1, part, slot) for part, slot in (slots | new).items()]
    (spark.createDataFrame(state, "version long, part string, slot int").coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/state/turn={(version + 1) % TURNS}"))


def upsert(spark: SparkSession, rows: DataFrame, key: str, path: str, buckets: int) -> None:
    """Add ``rows``, one per ``key``, to a data set in ``buckets`` parts by hash of the key.
    They replace stored rows of the same key; buckets without new rows aren't touched."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string").alias("store_part")
    parts = [r[0] for r in rows.select(bucket).distinct().collect()]
    stored = read_parts(spark, path, parts)
    if stored is not None:
        rows = stored.join(rows.select(key), key, "left_anti").unionByName(rows)
    replace_parts(spark, rows.select("*", bucket), path, parts=parts)


def part_sizes(rows: DataFrame) -> DataFrame:
    """Rows and files of every part of a data set as returned by ``read_parts``."""
    file = F.col("_metadata.file_path")
    return (rows.groupBy(F.regexp_extract(file, "/store_part=([^/]+)/", 1).alias("part"))
            .agg(F.count("*").alias("rows"), F.countDistinct(file).alias("files")))


def _numbered_files(rows: DataFrame, sizes: DataFrame, max_rows: int) -> DataFrame:
    """``rows`` dealt to as few files of at most ``max_rows`` rows as each part allows.

    Rows are numbered without sorting a part as a whole: within small groups by hash,
    which are then lined up."""
    large = sizes.where(F.col("rows") > max_rows).agg(F.max("rows")).first()[0]
    if large is None:
        return rows.withColumn("store_file", F.lit(0))
    groups = max(1, large // min(max_rows, 100_000))
    columns, group = rows.columns, ["store_part", "store_group"]
    rows = rows.withColumn("store_id", F.monotonically_increasing_id()).withColumn(
        "store_group", F.pmod(F.xxhash64("store_id"), F.lit(groups)))
    counts = rows.groupBy(*group).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("store_part").orderBy("store_group")) - F.col("n")
    number = F.row_number().over(Window.partitionBy(*group).orderBy("store_id")) - 1
    return (rows.withColumn("store_number", number)
            .join(counts.select(*group, before.alias("store_before")), group)
            .withColumn("store_file", F.floor((F.col("store_before") + F.col("store_number")) / max_rows).cast("int"))
            .select(*columns, "store_file"))


def compact(spark: SparkSession, path: str, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Merge the files of every part into as few as ``max_rows`` rows per file allow.

    Merged rows are compared with the old ones, by number and by a sum of hashes, before
    they take their place. Parts that can't do with fewer files are left alone. Returns
    ``part``, ``rows``, ``files_before`` and ``files_after``."""
    def content(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())

    def same_rows(merged: DataFrame) -> None:
        if content(merged) != wanted:
            raise RuntimeError(f"merged files of {path} hold other rows than the files they replace")

    found = "part string, rows long, files long"
    stored = read_parts(spark, path)
    if stored is None:
        return spark.createDataFrame([], "part string, rows long, files_before long, files_after long")
    # one row per part
    before = spark.createDataFrame(part_sizes(stored).collect(), found)
    many = [r.part for r in before.collect() if r.files > -(-r.rows // max_rows)]
    if many:
        scattered = read_parts(spark, path, many)
        wanted = content(scattered)
        rows = scattered.withColumn("store_part", F.regexp_extract(
            F.col("_metadata.file_path"), "/store_part=([^/]+)/", 1))
        replace_parts(spark, _numbered_files(rows, before, max_rows), path, same_rows)
    after = part_sizes(read_parts(spark, path)).select("part", F.col("files").alias("files_after"))
    return before.withColumnRenamed("files", "files_before").join(after, "part")
