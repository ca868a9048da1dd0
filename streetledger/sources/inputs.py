"""Input tables for the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streetledger import schemas
from streetledger.operators.skew import ensure_parallelism
from streetledger.sources import landed, tables
from streetledger.sources.files import Folder
from streetledger.sources.warehouse import TableSpec, Warehouse

UPDATES = TableSpec("request_updates", schemas.UPDATES)
PAGES = TableSpec("request_pages", schemas.PAGES)
WEEKLY_PAGES = TableSpec("weekly_pages", schemas.WEEKLY_PAGES)
REQUEST_LINES = TableSpec("request_csv_lines", schemas.LINES)
LOOKUP_LINES = TableSpec("lookup_csv_lines", schemas.LINES)

_LANDED_PAGES = "landed/pages"

# Inputs that can also be read directly from landed files, mapped to their subfolder and reader.
_LANDED = {
    PAGES.name: (_LANDED_PAGES, landed.read_pages),
    REQUEST_LINES.name: ("landed/requests", landed.read_lines),
    LOOKUP_LINES.name: ("landed/lookups", landed.read_lines),
}

# Maximum input bytes per core in each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20


@dataclass(frozen=True)
class Inputs:
    """Reader for inputs stored as ``<name>.parquet``, ``<name>.csv``, landed files or warehouse tables."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec, required: bool = True) -> DataFrame:
        """Read a table with its declared schema. A missing optional table reads as empty."""
        folder = Folder(self.spark, self.folder)
        name = spec.name
        reader = self.spark.read.schema(schemas.to_ddl(spec.schema))
        if folder.has(f"{name}.parquet"):
            return reader.parquet(f"{folder.path}/{name}.parquet")
        if folder.has(f"{name}.csv"):
            strict_reader = reader.options(
                header=True, escape='"', mode="FAILFAST", enforceSchema=False
            )
            return strict_reader.csv(f"{folder.path}/{name}.csv")
        subfolder, read_files = _LANDED.get(name, (None, None))
        if subfolder and folder.has(subfolder):
            return read_files(self.spark, f"{folder.path}/{subfolder}")
        table = Warehouse(self.spark, self.folder)[spec]
        if required and not table.exists():
            raise FileNotFoundError(f"{folder.path} has no table {name}")
        return table.read()

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream existing and new files from ``<name>.parquet`` or the landed pages.

        The folder may be empty but must exist, so that a wrong path isn't mistaken for an idle source.
        """
        folder = Folder(self.spark, self.folder)
        name = spec.name
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        if folder.has(f"{name}.parquet"):
            # The file stream source rejects a single file path, but accepts a glob that matches one.
            return reader.schema(schemas.to_ddl(spec.schema)).parquet(
                f"{folder.path}/{{{name}.parquet}}"
            )
        if spec == PAGES and folder.has(_LANDED_PAGES):
            return landed.as_pages(
                reader.text(f"{folder.path}/{_LANDED_PAGES}", wholetext=True)
            )
        raise FileNotFoundError(f"{folder.path} has no files of {name} to stream")

    @property
    def raw(self) -> DataFrame:
        """The current batch of requests as the source returned it."""
        return self.read(tables.RAW)

    @property
    def updates(self) -> DataFrame:
        """Later versions of requests, with the time they were fetched."""
        return self.read(UPDATES)

    @property
    def versions(self) -> DataFrame:
        """All known request versions: the union of the raw batch and its updates."""
        return self.raw.unionByName(self.updates.drop("fetched_at"))

    @property
    def history(self) -> DataFrame:
        """The processed table."""
        return self.read(tables.PROCESSED)

    @property
    def history_if_any(self) -> DataFrame:
        """The processed table, or an empty DataFrame before the first run creates it."""
        return self.read(tables.PROCESSED, required=False)

    @property
    def categories(self) -> DataFrame:
        """The lookup table mapping request types to categories."""
        return self.read(tables.CATEGORIES)

    @property
    def areas(self) -> DataFrame:
        """The names of the community areas."""
        return self.read(tables.AREAS)

    @property
    def population(self) -> DataFrame:
        """The side and population of each area."""
        return self.read(tables.POPULATION)

    @property
    def pages(self) -> DataFrame:
        """Landed responses from the paginated API, one row per attempt."""
        return ensure_parallelism(self.read(PAGES), "page_id")

    @property
    def weekly_pages(self) -> DataFrame:
        """Landed responses from several weekly runs, each with its ``run_date``."""
        return self.read(WEEKLY_PAGES)

    @property
    def request_lines(self) -> DataFrame:
        """The lines of the landed request CSV files."""
        return ensure_parallelism(self.read(REQUEST_LINES), "file_name", "line_no")

    @property
    def lookup_lines(self) -> DataFrame:
        """The lines of the manually maintained category and area files."""
        return self.read(LOOKUP_LINES)
