"""Row count validation shared by the jobs that move data."""

from dataclasses import dataclass


class RowCountMismatch(RuntimeError):
    """Raised when a job's output does not have the expected row count."""


def verify_row_count(label: str, actual: int, expected: int) -> None:
    """Raise ``RowCountMismatch`` if the counts differ. ``label`` identifies the dataset in the error message."""
    if actual != expected:
        raise RowCountMismatch(
            f"{label}: expected {expected:,} rows but found {actual:,}"
        )


@dataclass(frozen=True)
class LoadResult:
    """The verified row counts of one load."""

    load_id: str
    rows_before: int
    rows_loaded: int
    rows_after: int
