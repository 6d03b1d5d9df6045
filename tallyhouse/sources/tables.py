"""Access to the input tables of an extract."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure_session
from tallyhouse.settings import CRM_FIELDS, CrmFields
from tallyhouse.sources import crm
from tallyhouse.sources.bill_export import read_export_files
from tallyhouse.sources.documents import scan_documents
from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.sources.society_changes import read_document_files

# Tables that store raw JSON text. Their JSON files are read as numbered text records, unparsed.
_RAW_TEXT_READERS = {
    "crm_pages": crm.read_page_files,
    "bill_export": read_export_files,
    "society_changes": read_document_files,
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables of an extract on demand, each with its declared schema.

    Attributes:
        folder: base directory with one ``<table>.<fmt>`` file or directory per table.
        fmt: ``parquet``, ``orc``, or ``json`` for raw exports and saved responses.
        paths: path overrides for tables stored elsewhere.
        frames: DataFrames to use instead of reading from storage, by table name.
        crm_fields: the keys of the CRM's custom fields.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    crm_fields: CrmFields = CRM_FIELDS

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return self.paths.get(name, f"{self.folder}/{name}.{self.fmt}")

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        if name in self.frames:
            return self.frames[name]
        if self.fmt == "json" and name in _RAW_TEXT_READERS:
            return _RAW_TEXT_READERS[name](self.spark, self.path(name))
        return scan_documents(
            self.spark, self.path(name), TABLE_SCHEMAS[name], self.fmt
        )

    @property
    def bills(self) -> DataFrame:
        return self.read("bills")

    @property
    def societies(self) -> DataFrame:
        return self.read("societies")

    @property
    def billings(self) -> DataFrame:
        return self.read("billings")

    @property
    def trip_items(self) -> DataFrame:
        return self.read("trip_items")

    @property
    def crm_pages(self) -> DataFrame:
        return self.read("crm_pages")

    @property
    def bill_export(self) -> DataFrame:
        return self.read("bill_export")

    @property
    def society_changes(self) -> DataFrame:
        return self.read("society_changes")

    @property
    def organisations(self) -> DataFrame:
        """The organisations parsed from the CRM pages."""
        return crm.organisations(self.crm_pages, self.crm_fields)
