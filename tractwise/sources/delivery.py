"""Results of file and archive ingestion: typed rows, quarantined input and archive summaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tractwise.functions.sql import quote
from tractwise.session import session_settings
from tractwise.sources.csv_lines import LINE, REASON
from tractwise.sources.storage import Folder

KIND = "kind"
ROW = "row"
QUARANTINED = "quarantined"
ARCHIVE = "archive"
TABLE = "delivery"

# Allowing more concurrent writers than there are kinds avoids a per-task sort by kind.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class Delivery:
    """Ingested records of every ``kind`` in one DataFrame, written in a single pass and commit.

    ``origin`` lists the lineage columns and ``fields`` lists the typed data columns.
    """

    records: DataFrame
    origin: tuple[str, ...]
    fields: tuple[str, ...]

    def __post_init__(self) -> None:
        if conflicts := {KIND, LINE, REASON, *self.origin} & set(self.fields):
            raise ValueError(f"the column names {sorted(conflicts)} are reserved")

    @property
    def rows(self) -> DataFrame:
        """The valid rows, with their lineage and typed data columns."""
        valid_df = self.records.filter(f"{KIND} = '{ROW}'")
        return valid_df.selectExpr(*self.origin, *map(quote, self.fields))

    @property
    def quarantine(self) -> DataFrame:
        """The quarantined records, with the ``reason`` and, for rejected lines, the raw text."""
        return self.records.filter(f"{KIND} = '{QUARANTINED}'").select(
            *self.origin, REASON, LINE
        )

    def store(self, folder: Folder) -> "Delivery":
        """Write the records partitioned by ``kind`` and return the stored copy.

        The write replaces any earlier attempt, so reruns and restarts never duplicate or lose data.
        """
        with session_settings(folder.spark, _WRITE_SETTINGS):
            return Delivery(
                folder.write(TABLE, self.records, KIND), self.origin, self.fields
            )
