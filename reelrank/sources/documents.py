"""Document storage for the web application, backed by a database or a folder of JSON files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructField, StructType

from reelrank.sources import schemas
from reelrank.sources.versions import (
    CHANGES,
    list_committed_versions,
    get_latest_version_number,
    new_version_path,
)


@dataclass(frozen=True)
class Container:
    """A document collection keyed by ``id``. Field names are the schema's columns in camel case."""

    name: str
    schema: str

    def columns(self) -> list[str]:
        """Return the column names used in the store."""
        return StructType.fromDDL(self.schema).names

    def fields(self) -> StructType:
        """Return the document schema, with camel case field names."""
        columns = StructType.fromDDL(self.schema)
        return StructType(
            [StructField(_camel_case(col.name), col.dataType) for col in columns]
        )

    def as_documents(self, df: DataFrame) -> DataFrame:
        """Select the container's columns and rename them to the document field names."""
        return df.select(self.columns()).toDF(*self.fields().names)


# Containers used by the web application, keyed by store table name.
CONTAINERS = {
    "movies": Container("movies", schemas.STORED_MOVIES),
    "ratings": Container("ratings", schemas.KEYED_RATINGS),
    "predictions": Container("predicted-ratings", schemas.PREDICTION_LISTS),
}


@dataclass(frozen=True)
class DocumentDatabase:
    """Any Spark data source whose append mode upserts documents by ``id``.

    Attributes:
        connector: The data source's format name. Its package must be on the classpath.
        container_option: The connector option that specifies the container name.
        options: Other connector options, such as endpoint and database. They may contain
            credentials, so they are excluded from ``repr``.
    """

    connector: str
    container_option: str = "collection"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, container: Container) -> DataFrame:
        """Read a container using the store's column names; missing fields are null."""
        reader = spark.read.format(self.connector).schema(container.fields())
        return (
            reader.options(**self._options_for(container))
            .load()
            .toDF(*container.columns())
        )

    def upsert(self, container: Container, df: DataFrame) -> None:
        """Upsert the container's columns of ``df`` as documents, in parallel from the executors."""
        writer = container.as_documents(df).write.format(self.connector)
        writer.options(**self._options_for(container)).mode("append").save()

    def _options_for(self, container: Container) -> dict[str, str]:
        return {**self.options, self.container_option: container.name}


@dataclass(frozen=True)
class DocumentFolder:
    """Documents stored as JSON Lines, for bulk import or in place of a database.

    Each upsert writes a numbered version to the container's folder. Reads return the latest
    document for each ``id``.
    """

    root: str

    def read(self, spark: SparkSession, container: Container) -> DataFrame:
        """Read a container using the store's column names."""
        versions = list_committed_versions(spark, f"{self.root}/{container.name}")
        documents_df = spark.read.json(
            [version.path for version in versions], container.fields()
        )
        if len(versions) > 1:
            latest = max_by(struct(*documents_df.columns), "_metadata.file_path")
            documents_df = (
                documents_df.groupBy("id")
                .agg(latest.alias("latest"))
                .select("latest.*")
            )
        return documents_df.toDF(*container.columns())

    def upsert(self, container: Container, df: DataFrame) -> None:
        """Write the container's columns of ``df`` as documents in a new version."""
        folder = f"{self.root}/{container.name}"
        next_version = (
            get_latest_version_number(list_committed_versions(df.sparkSession, folder))
            + 1
        )
        container.as_documents(df).write.json(
            new_version_path(folder, next_version, CHANGES)
        )


Destination = DocumentDatabase | DocumentFolder


def _camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)
