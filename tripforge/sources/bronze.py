"""Bronze layer: raw CSV files from upstream sources, partitioned by batch date."""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripforge.concurrency import run_concurrently
from tripforge.operators.csv_lines import (
    RAW_LINE_COL,
    is_blank,
    parse_lines,
    to_csv_line,
)
from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    Schema,
    get_declared_schema,
    quoted,
)
from tripforge.sources import storage
from tripforge.sources.batch_table import (
    BatchTable,
    WriteResult,
    batch_date_from_folder,
)

# Use control characters that cannot occur in a line so the CSV source returns whole lines. It still
# drops each file's header and blank lines, splits large files and reads compressed ones.
_RAW_LINE_READ_OPTIONS = {
    "header": "true",
    "sep": "\n",
    "quote": "\r",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LANDED_FILE_COL = "landed_file"
_LINES_PER_CHUNK = 500_000
_MAX_FOLDER_NAME_LENGTH = 230
# Marks a partition value as the hash of an overlong file name. That name then prefixes each line.
_PLACEHOLDER_MARKER = "~~"

# Manifest of a batch's exported files. Readers skip names that start with an underscore.
_EXPORT_MANIFEST = "_EXPORTED"


class DeliveredBatchError(FileExistsError):
    """Raised when an export would overwrite upstream source files, which may have no backup."""


def is_record() -> Column:
    """Return a predicate matching data lines, excluding the header (line 1) and blank lines."""
    return (F.col("line_no") != 1) & ~is_blank()


def ingestion_counts() -> list[Column]:
    """Return aggregates over parsed rows: total ``records_read`` and ``corrupt_records``."""
    return [
        F.count("*").alias("records_read"),
        F.count(CORRUPT_RECORD_COL).alias("corrupt_records"),
    ]


@dataclass(frozen=True)
class BronzeTable:
    """CSV files with headers, stored at any depth under ``root/<folder_key>=<date>/``.

    Fields are read by position and the header is ignored. The batch date comes from the partition
    path, because the date in the source record can be wrong or truncated.
    """

    spark: SparkSession
    root: str
    schema: Schema = field(default_factory=lambda: get_declared_schema("trip_schema"))
    folder_key: str = BATCH_COL

    def batches(self) -> list[date]:
        """List the landed batch dates, oldest first."""
        return self._files.batches()

    def read(
        self, batches: Collection[date] | None = None, allow_non_finite: bool = False
    ) -> DataFrame:
        """Read each line as ``batch_date``, typed fields, ``_corrupt_record`` and ``file_name``.

        ``batches`` defaults to all; a missing partition raises ``MissingBatchError``.
        """
        return self._parse(
            _read_raw_lines(self.spark.read, self._files.folders(batches)),
            allow_non_finite,
        )

    def stream(self, **source_options: str) -> DataFrame:
        """Stream newly landed files, producing the same rows as ``read``.

        ``source_options`` are passed to the file source, for example ``maxBytesPerTrigger``.
        """
        storage.make_folder(self.spark, self.root)
        reader = self.spark.readStream.options(**source_options)
        return self._parse(_read_raw_lines(reader, self.root), allow_non_finite=False)

    def write(
        self, df: DataFrame, batches: Collection[date]
    ) -> dict[date, WriteResult]:
        """Export the typed rows of ``batches`` as CSV that round-trips through ``read``."""
        lines_df = df.select(BATCH_COL, to_csv_line(self.schema).alias(RAW_LINE_COL))
        return self.write_lines(lines_df, batches)

    def write_lines(
        self, lines_df: DataFrame, batches: Collection[date]
    ) -> dict[date, WriteResult]:
        """Export the serialized ``raw_line`` values of ``batches``, with a header in every file.

        Overwrites previous exports. Raises ``DeliveredBatchError`` if a batch has any other files.
        """
        batch_paths = [self._files.folder(batch) for batch in batches]
        for path in batch_paths:
            self._refuse_if_delivered(path)
        output_df = lines_df.withColumnRenamed(RAW_LINE_COL, self._header)
        write_results = self._files.replace(output_df, batches)
        run_concurrently(
            self.spark, (partial(self._list_as_exported, path) for path in batch_paths)
        )
        return write_results

    def land(
        self, lines_df: DataFrame, lines_per_piece: int = _LINES_PER_CHUNK
    ) -> None:
        """Restore files from an archive of ``batch_date, file_name, line_no, raw_line`` rows.

        Each file becomes a directory of part files, which are written in parallel and start with
        the standard header in place of line 1. Landing a file again overwrites all of its parts.
        """
        encoded_name = _encode_folder_name("file_name")
        has_valid_length = F.length(encoded_name).between(1, _MAX_FOLDER_NAME_LENGTH)
        partition_value = F.when(has_valid_length, encoded_name).otherwise(
            F.concat(F.lit(_PLACEHOLDER_MARKER), F.md5("file_name"))
        )
        line = F.when(has_valid_length, F.col(RAW_LINE_COL)).otherwise(
            F.concat_ws(",", encoded_name, RAW_LINE_COL)
        )
        (
            lines_df.select(
                F.col(BATCH_COL).alias(self.folder_key),
                partition_value.alias(_LANDED_FILE_COL),
                "line_no",
                F.when(is_record(), line).otherwise(" ").alias(self._header),
            )
            .hint("rebalance", self.folder_key, _LANDED_FILE_COL)
            .sortWithinPartitions(self.folder_key, _LANDED_FILE_COL, "line_no")
            .drop("line_no")
            .write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=lines_per_piece
            )
            .options(**_RAW_LINE_READ_OPTIONS)
            .partitionBy(self.folder_key, _LANDED_FILE_COL)
            .csv(self.root)
        )

    @property
    def _header(self) -> str:
        return ",".join(self.schema)

    @property
    def _files(self) -> BatchTable:
        """The files as a table of raw lines. The only data column's name is the CSV header."""
        schema = {BATCH_COL: "date", self._header: "string"}
        return BatchTable(
            self.spark,
            self.root,
            schema,
            (),
            "csv",
            _RAW_LINE_READ_OPTIONS,
            self.folder_key,
        )

    def _refuse_if_delivered(self, batch_path: str) -> None:
        source_files = set(self._visible_names(batch_path))
        if source_files and storage.exists(
            self.spark, manifest_path := f"{batch_path}/{_EXPORT_MANIFEST}"
        ):
            source_files -= set(
                storage.read_text(self.spark, manifest_path).splitlines()
            )
        if source_files:
            raise DeliveredBatchError(
                f"{batch_path} holds delivered files such as {min(source_files)}"
            )

    def _list_as_exported(self, batch_path: str) -> None:
        manifest = "\n".join(self._visible_names(batch_path))
        storage.write_text(self.spark, f"{batch_path}/{_EXPORT_MANIFEST}", manifest)

    def _visible_names(self, batch_path: str) -> list[str]:
        names = storage.list_names(self.spark, batch_path)
        return [name for name in names if not name.startswith(("_", "."))]

    def _parse(self, lines_df: DataFrame, allow_non_finite: bool) -> DataFrame:
        landed_name = _partition_value_from_path(_LANDED_FILE_COL)
        is_placeholder = F.col("_path").contains(
            f"/{_LANDED_FILE_COL}={_PLACEHOLDER_MARKER}"
        )
        line = F.when(
            is_placeholder, F.substr(RAW_LINE_COL, F.instr(RAW_LINE_COL, ",") + 1)
        ).otherwise(F.col(RAW_LINE_COL))
        basename = F.replace(
            F.substring_index("_path", "/", -1), F.lit("+"), F.lit("%2B")
        )
        file_name = (
            F.when(
                is_placeholder,
                _decode_folder_name(F.substring_index(RAW_LINE_COL, ",", 1)),
            )
            .when(
                F.col("_path").contains(f"/{_LANDED_FILE_COL}="),
                _decode_folder_name(landed_name),
            )
            .otherwise(F.url_decode(basename))
        )
        with_metadata_df = lines_df.select(
            batch_date_from_folder(_partition_value_from_path(self.folder_key)).alias(
                BATCH_COL
            ),
            file_name.alias("file_name"),
            line.alias(RAW_LINE_COL),
        )
        parsed_df = parse_lines(
            with_metadata_df.filter(F.isnotnull(BATCH_COL)),
            self.schema,
            allow_non_finite,
        )
        return parsed_df.selectExpr(
            BATCH_COL, *map(quoted, self.schema), CORRUPT_RECORD_COL, "file_name"
        )


def _read_raw_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read the ``_path`` and ``raw_line`` of every line, excluding headers and blank lines.

    Only the CSV source can drop the header of a file that is read in splits. It also treats lines
    of control characters (typical of a torn write) as blank, so a text scan adds those back.
    """
    reader = reader.schema(f"{RAW_LINE_COL} string").option("recursiveFileLookup", True)
    columns = F.col("_metadata.file_path").alias("_path"), RAW_LINE_COL
    is_control_line = F.col(RAW_LINE_COL).rlike(r"\A[\x00-\x20]*+\z") & ~is_blank()
    control_lines_df = (
        reader.format("text").load(paths).select(*columns).filter(is_control_line)
    )
    return (
        reader.format("csv")
        .options(**_RAW_LINE_READ_OPTIONS)
        .load(paths)
        .select(*columns)
        .union(control_lines_df)
    )


def _partition_value_from_path(key: str) -> Column:
    return F.substring_index(F.substring_index("_path", f"/{key}=", -1), "/", 1)


def _encode_folder_name(column: str) -> Column:
    """URL-encode using ``~`` instead of ``%`` to avoid double escaping in paths and URIs."""
    return F.translate(
        F.replace(F.url_encode(column), F.lit("*"), F.lit("%2A")), "%", "~"
    )


def _decode_folder_name(encoded_name: Column) -> Column:
    return F.url_decode(F.replace(encoded_name, F.lit("~"), F.lit("%")))
