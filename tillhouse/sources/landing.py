"""Access to the landing zone, where upstream systems deliver data for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.json_text import allow_duplicate_json_keys
from tillhouse.sources import api, events
from tillhouse.storage.files import HadoopFiles

SCHEMAS = {
    **{stream.table: stream.table_schema for stream in api.STREAMS.values()},
    "api_pages": api.PAGE_SCHEMA,
    "web_events": events.EVENT_SCHEMA,
    "event_lines": events.LINE_SCHEMA,
    "customer_segments": "customer_id string, segment_label string",
    "revenue_trend": "day date, actual_revenue double, predicted_revenue double, is_forecast boolean",
    "order_volume_trend": (
        "day date, actual_order_count bigint, predicted_order_count double, is_forecast boolean"
    ),
}


class LandingZone:
    """Reads the inputs in `folder` with explicit schemas.

    Each input is stored as Parquet at `<name>.parquet`. Three may instead be raw files in a `<name>` folder:
    `web_events` and `event_lines` as daily gzip JSON-lines files whose names match `event_pattern`, and
    `api_pages` as saved responses.
    """

    def __init__(
        self, spark: SparkSession, folder: str, event_pattern: str = events.FILE_PATTERN
    ) -> None:
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._event_pattern = event_pattern
        self._files = HadoopFiles(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return (
            self._files.exists(self.path(name)) or self._plain_files(name) is not None
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def pages(self) -> DataFrame:
        """Read the API response pages."""
        folder = self._plain_files("api_pages")
        return (
            api.read_page_files(self.spark.read, folder)
            if folder
            else self.table("api_pages")
        )

    def event_history(self) -> events.EventSource:
        """Return the source for historical events."""
        return self._event_files("web_events") or events.EventArchive(
            self.table("web_events")
        )

    def event_arrivals(self) -> events.EventFiles | events.EventLines:
        """Return the source for newly arrived, unparsed export files."""
        return self._event_files("event_lines") or events.EventLines(
            self.table("event_lines")
        )

    def all_events(self) -> events.EventSource:
        """Return a source that combines historical events with any newer export files."""
        if not self.has("event_lines"):
            return self.event_history()
        return events.ChainedEventSource(self.event_history(), self.event_arrivals())

    def event_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream export files as they arrive, returning typed events for Parquet or raw lines for gzip."""
        folder = self._plain_files("web_events")
        if folder is None:
            return self._table_stream("web_events", files_per_batch)
        text_df = self._stream_reader(files_per_batch).text(
            folder, pathGlobFilter=self._event_pattern
        )
        return events.select_lines_with_file_name(text_df).repartition(
            self.spark.sparkContext.defaultParallelism
        )

    def page_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream API response pages as their files arrive."""
        folder = self._plain_files("api_pages")
        if folder is None:
            return self._table_stream("api_pages", files_per_batch)
        return api.read_page_files(self._stream_reader(files_per_batch), folder)

    def _plain_files(self, name: str) -> str | None:
        folder = f"{self.folder}/{name}"
        return folder if self._files.exists(folder) else None

    def _event_files(self, name: str) -> events.EventFiles | None:
        folder = self._plain_files(name)
        return (
            events.EventFiles(self.spark, folder, self._event_pattern)
            if folder
            else None
        )

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _table_stream(self, name: str, files_per_batch: int | None) -> DataFrame:
        # The streaming file source rejects a single-file path, but accepts a glob matching a file or a folder.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self._stream_reader(files_per_batch).schema(SCHEMAS[name]).parquet(pattern)
        )
