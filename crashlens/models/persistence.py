"""Save and load fitted encodings and models as JSON documents."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from crashlens.runtime import create_literal_df
from crashlens.sources.stored import VersionedTable

_SCHEMA = "document string"


def save_document(spark: SparkSession, folder: str, document: dict) -> None:
    """Atomically overwrite the document in ``folder``, preserving full float precision."""
    VersionedTable(spark, folder).replace(
        create_literal_df(spark, [[json.dumps(document)]], _SCHEMA)
    )


def load_document(spark: SparkSession, folder: str) -> dict:
    """Load the latest document saved in ``folder``."""
    row = VersionedTable(spark, folder, _SCHEMA).read().first()
    if row is None:
        raise FileNotFoundError(f"Nothing has been saved in {folder}.")
    return json.loads(row["document"])
