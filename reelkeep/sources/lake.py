"""Data lake stored as a plain Parquet directory that any engine can query.

Each change is fully staged in a sibling directory before it is applied. If a run fails during
staging, the lake is untouched. If it fails after staging, `read` returns the data as if the change
had been applied, and the next write finishes applying it.
"""

import json
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.schemas import CATALOG_SCHEMA, TEXT
from reelkeep.sources import files
from reelkeep.sources.tables import empty_table

_STAGED_ROWS_FOLDER = "rows"
_MANIFEST_FILE = "change.json"
_APPLIED_MARKER = "_APPLIED"
_DELIVERIES = "_DELIVERIES"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


@dataclass(frozen=True)
class _ChangeManifest:
    """Records what a staged change replaces and which deliveries the lake contains afterwards."""

    deliveries: Sequence[str]
    everything: bool = False
    partitions: Sequence[str] = ()
    files: Sequence[str] = ()


@dataclass(frozen=True)
class Lake:
    """A single-writer Parquet dataset, optionally partitioned by one column."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    columns: StructType = field(default_factory=lambda: CATALOG_SCHEMA)

    def read(
        self,
        columns: StructType | None = None,
        partitions: Collection[str | None] | None = None,
    ) -> DataFrame:
        """Read the lake with its own or the given schema. Columns missing from a file are null.

        If `partitions` is given, only those partition directories are listed. A directory without
        a completed write raises FileNotFoundError, as it would look like an empty or smaller lake.
        """
        columns = columns or self.columns
        if staging_dir := self._stopped_attempt():
            return self._within(self._read_with(staging_dir, columns), partitions)
        if (version := self.version()) is not None:
            df = self._scan(self.path, self._present(partitions), columns)
            if self.version() == version:
                return df
        raise FileNotFoundError(f"there is no complete lake at {self.path}")

    def read_files(
        self, file_names: Sequence[str], columns: StructType | None = None
    ) -> DataFrame:
        """Read specific `data_files` with the given schema, or their merged schema by default."""
        if columns:
            return self._scan(self.path, file_names, columns)
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        return reader.parquet(*(f"{self.path}/{name}" for name in file_names))

    def version(self) -> int | None:
        """Return a version that changes with each completed write, or None while one is pending."""
        written_at = files.get_modification_time(
            self.spark, self.path, files.SUCCESS_MARKER
        )
        return None if self._stopped_attempt() else written_at

    def deliveries(self) -> list[str]:
        """Return the names of the deliveries appended since the lake was last overwritten."""
        if staging_dir := self._stopped_attempt():
            return list(self._change_of(staging_dir)[0].deliveries)
        log_path = f"{self.path}/{_DELIVERIES}"
        log_exists = files.exists(self.spark, log_path)
        return json.loads(files.read_text(self.spark, log_path)) if log_exists else []

    def data_files(
        self, partitions: Collection[str | None] | None = None
    ) -> dict[str, int]:
        """Return data file sizes by relative path, optionally limited to the given partitions."""
        return {
            f"{folder}/{name}".lstrip("/"): size
            for folder in self._present(partitions)
            for name, size in files.data_files(
                self.spark, f"{self.path}/{folder}"
            ).items()
        }

    def recover(self) -> None:
        """Apply any pending change. Writers that derive rows from the lake must call this first."""
        if staging_dir := self._stopped_attempt():
            self._apply(staging_dir)

    def write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Write rows to the lake in `overwrite` or `append` mode."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"the mode must be overwrite or append, not {mode!r}")
        if not files.exists(self.spark, self.path) and not self._stopped_attempt():
            self._save(rows, self.path)
        elif mode == "append":
            self._change(rows, _ChangeManifest(self.deliveries()))
        else:
            files.check_replaceable(self.spark, self.path)
            self._change(rows, _ChangeManifest([], everything=True))

    def append_once(self, rows: DataFrame, delivery: str) -> None:
        """Append a delivery idempotently, skipping it if its name is already recorded."""
        if delivery in (loaded_deliveries := self.deliveries()):
            self.recover()
        else:
            self._change(rows, _ChangeManifest([*loaded_deliveries, delivery]))

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the contents with rows computed from the lake itself."""
        files.check_replaceable(self.spark, self.path)
        self._change(rows, _ChangeManifest(self.deliveries(), everything=True))

    def replace_partitions(
        self, rows: DataFrame, values: Collection[str | None]
    ) -> None:
        """Overwrite the partitions for `values`, emptying any that have no matching rows."""
        if self.partition_by is None or "" in values:
            raise ValueError(
                "replacing partitions needs a partitioned lake and non-empty values"
            )
        manifest = _ChangeManifest(
            self.deliveries(), partitions=[*map(self._subfolder, values)]
        )
        for partition_dir in manifest.partitions:
            files.check_replaceable(self.spark, f"{self.path}/{partition_dir}")
        self._change(self._within(rows, values), manifest)

    def replace_files(self, rows: DataFrame, file_names: Collection[str]) -> None:
        """Replace specific `data_files` with `rows`, moving the originals to `<path>.replaced`."""
        self._change(rows, _ChangeManifest(self.deliveries(), files=list(file_names)))

    def _change(self, rows: DataFrame, manifest: _ChangeManifest) -> None:
        self.recover()
        staging_dir = f"{self._beside('rewrites')}/{uuid.uuid4().hex}"
        metadata = {"change": asdict(manifest), "columns": rows.schema.jsonValue()}
        files.write_text(
            self.spark, f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(metadata)
        )
        self._save(rows, f"{staging_dir}/{_STAGED_ROWS_FOLDER}")
        self._apply(staging_dir)
        # Delete the staged rows before the marker, or a partial cleanup would look like a pending change.
        files.remove_temp_folder(self.spark, f"{staging_dir}/{_STAGED_ROWS_FOLDER}")
        files.remove_temp_folder(self.spark, staging_dir)

    def _apply(self, staging_dir: str) -> None:
        """Commit the staged rows to the lake. Every step is idempotent, so retries are safe."""
        (manifest, columns), data_dir = (
            self._change_of(staging_dir),
            f"{staging_dir}/{_STAGED_ROWS_FOLDER}",
        )
        if manifest.everything:
            self._save(self._scan(data_dir, [""], columns), self.path)
        elif manifest.partitions:
            self._overwrite_partitions(data_dir, manifest.partitions, columns)
        else:
            for name in manifest.files:
                if files.exists(self.spark, old_path := f"{self.path}/{name}"):
                    files.move(
                        self.spark, old_path, f"{self._beside('replaced')}/{name}"
                    )
            for name in files.data_files(self.spark, data_dir):
                files.move(self.spark, f"{data_dir}/{name}", f"{self.path}/{name}")
        metadata_files = {
            _DELIVERIES: json.dumps(manifest.deliveries),
            files.SUCCESS_MARKER: "",
        }
        for name, text in metadata_files.items():
            files.write_text(self.spark, f"{self.path}/{name}", text, renewed=True)
        files.write_text(self.spark, f"{staging_dir}/{_APPLIED_MARKER}", "")

    def _overwrite_partitions(
        self, data_dir: str, partition_dirs: Sequence[str], columns: StructType
    ) -> None:
        staged_df = self._scan(data_dir, [""], columns)
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", partitionBy=self.partition_by)
        for empty_partition in set(partition_dirs) - set(
            files.list_subfolders(self.spark, data_dir)
        ):
            empty_df = staged_df.drop(self.partition_by).limit(0)
            empty_df.write.parquet(f"{self.path}/{empty_partition}", "overwrite")

    def _read_with(self, staging_dir: str, columns: StructType) -> DataFrame:
        """Read the lake as it will be once the staged change is applied."""
        manifest, _ = self._change_of(staging_dir)
        dfs = [self._scan(f"{staging_dir}/{_STAGED_ROWS_FOLDER}", [""], columns)]
        if not manifest.everything:
            candidates = files.data_files(self.spark, self.path).keys() - set(
                manifest.files
            )
            retained_files = [
                name
                for name in candidates
                if name.split("/")[0] not in manifest.partitions
            ]
            dfs.append(self._scan(self.path, retained_files, columns))
        return reduce(DataFrame.union, dfs)

    def _stopped_attempt(self) -> str | None:
        success_marker = f"{_STAGED_ROWS_FOLDER}/{files.SUCCESS_MARKER}"
        for name in files.list_subfolders(self.spark, self._beside("rewrites")):
            staging_dir = f"{self._beside('rewrites')}/{name}"
            is_staged = files.exists(self.spark, f"{staging_dir}/{success_marker}")
            if is_staged and not files.exists(
                self.spark, f"{staging_dir}/{_APPLIED_MARKER}"
            ):
                return staging_dir
        return None

    def _change_of(self, staging_dir: str) -> tuple[_ChangeManifest, StructType]:
        metadata = json.loads(
            files.read_text(self.spark, f"{staging_dir}/{_MANIFEST_FILE}")
        )
        return _ChangeManifest(**metadata["change"]), StructType.fromJson(
            metadata["columns"]
        )

    def _beside(self, suffix: str) -> str:
        return f"{self.path.rstrip('/')}.{suffix}"

    def _subfolder(self, value: str | None) -> str:
        escaped = _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value or ""
        )
        return f"{self.partition_by}={escaped or _NULL_PARTITION}"

    def _present(self, partitions: Collection[str | None] | None) -> list[str]:
        """Return the existing directories for `partitions`, or the lake root if it is None."""
        if partitions is None:
            return [""]
        partition_dirs = map(self._subfolder, partitions)
        return [
            name
            for name in partition_dirs
            if files.exists(self.spark, f"{self.path}/{name}")
        ]

    def _within(
        self, rows: DataFrame, partitions: Collection[str | None] | None
    ) -> DataFrame:
        if partitions is None:
            return rows
        partition_value = F.nvl(F.col(self.partition_by).cast(TEXT), F.lit(""))
        return rows.filter(
            partition_value.isin([partition or "" for partition in partitions])
        )

    def _scan(
        self, base_path: str, subpaths: Sequence[str], columns: StructType
    ) -> DataFrame:
        if not subpaths:
            return empty_table(self.spark, columns)
        reader = self.spark.read.schema(columns).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in subpaths)).select(
            *columns.names
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        writer = rows.write.options(
            partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(folder, "overwrite", partitionBy=self.partition_by)
