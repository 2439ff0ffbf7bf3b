"""Append-only journals, stored alongside a table, that record job progress for later runs."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripflow.sources import files


@dataclass(frozen=True)
class Journal:
    """A folder of text files numbered consecutively from 0. Entries are immutable and written atomically."""

    spark: SparkSession
    folder: str

    def has(self, entry_id: int) -> bool:
        """Return whether the entry exists."""
        return files.exists(self.spark, f"{self.folder}/{_format_entry_name(entry_id)}")

    def last(self) -> int:
        """Return the last entry ID, or -1 if empty. Uses binary search to avoid listing a long journal."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound - 1),
                True,
                upper_bound // 2,
                key=lambda entry_id: not self.has(entry_id),
            )
            - 1
        )

    def latest(self) -> str | None:
        """Return the text of the last entry, or None if the journal is empty."""
        last_id = self.last()
        return self._text(last_id) if last_id >= 0 else None

    def entries(self) -> list[str]:
        """Return the text of every entry, in order."""
        return [self._text(entry_id) for entry_id in range(self.last() + 1)]

    def append(self, text: str) -> None:
        """Write the next entry."""
        files.write_new_file_atomically(
            self.spark,
            f"{self.folder}/{_format_entry_name(self.last() + 1)}",
            text.encode(),
        )

    def _text(self, entry_id: int) -> str:
        return files.read_bytes(
            self.spark, f"{self.folder}/{_format_entry_name(entry_id)}"
        ).decode()


def build_entry_glob(max_entry_id: int) -> str:
    """Build a glob matching entries 0 through `max_entry_id`, with at most one alternative per digit."""
    name = _format_entry_name(max_entry_id)
    lower_id_globs = (
        f"{name[:index]}[0-{int(digit) - 1}]*"
        for index, digit in enumerate(name)
        if digit != "0"
    )
    return "{" + ",".join([name, *lower_id_globs]) + "}" if max_entry_id >= 0 else name


def _format_entry_name(entry_id: int) -> str:
    return f"{entry_id:010d}"
