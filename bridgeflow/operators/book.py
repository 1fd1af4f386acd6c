"""The bridge address book: an insert-only, lower-cased register of bridge contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOOK_KEY = ["chain", "bridge", "bridge_address"]


def first_registrations(rows: DataFrame) -> DataFrame:
    """Lower-case the key and keep, per key, its earliest ``added_at`` and that row's notes.

    Nothing is trimmed, so padded text is a different key.  Rows without ``added_at``
    rank after dated rows; on a tie any of the earliest rows' notes is kept.
    """
    keyed = rows.select(
        F.lower("chain").alias("chain"),
        F.lower("bridge").alias("bridge"),
        F.lower("bridge_address").alias("bridge_address"),
        "notes",
        "added_at",
    )
    order = F.struct(F.col("added_at").isNull(), F.col("added_at"))
    return keyed.groupBy(*BOOK_KEY).agg(
        F.min_by("notes", order).alias("notes"),
        F.min("added_at").alias("added_at"),
    )


def merge_address_book(book: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert-only merge: unseen keys are added, existing rows (and notes) never change.

    Merging the same rows again changes nothing.
    """
    fresh = first_registrations(new_rows).join(book.select(*BOOK_KEY), BOOK_KEY, "left_anti")
    return book.select(*BOOK_KEY, "notes", "added_at").unionByName(fresh)
