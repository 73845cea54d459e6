"""JDBC access to a fingerprint table in a relational database."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.types import StructType

from molspark.functions.fingerprints import (
    get_fingerprint_kind,
    require_same_kind,
    with_fingerprint_kind,
)
from molspark.functions.keys import KEYS_PER_BLOCK
from molspark.runtime import is_local, materialize, stage, task_count

BATCH_ROWS = 100_000
PAGE_ROWS = 10_000
PAGES_PER_TASK = 100
MAX_CONNECTIONS = 16
# Maximum number of keys that a single fetch inlines in IN clauses.
MAX_LISTED_KEYS = 2_000

_KEYS_PER_IN_CLAUSE = 500
_SETTING_PREFIX = "spark.molspark.jdbc."
_COLUMNS = ("db_index", "id", "smiles", "fingerprints")


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection properties such as ``user``, ``password`` and ``driver``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.molspark.jdbc.{url,user,password,driver}``.

        A local session without a URL falls back to an in-memory Derby database for trial runs.
        That database is visible only to the Spark process and is lost when the process exits.
        """
        settings = {
            name: value
            for name in ("url", "user", "password", "driver")
            if (value := spark.conf.get(_SETTING_PREFIX + name, None)) is not None
        }
        if "url" in settings:
            return cls(settings.pop("url"), settings)
        if not is_local(spark):
            raise ValueError(
                f"set {_SETTING_PREFIX}url to a database that all executors can reach"
            )
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent("derby.stream.error.file", os.devnull)
        return cls("jdbc:derby:memory:molspark;create=true")


class DatabaseTable:
    """A JDBC table with ``db_index`` (primary key), ``id``, ``smiles`` and ``fingerprints``.

    The companion table ``<name>_about`` stores the fingerprint kind and chunk size, and
    ``<name>_rejected`` stores the catalog rows rejected by the last load.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        database: Database | None = None,
        batch_rows: int = BATCH_ROWS,
        page_rows: int = PAGE_ROWS,
    ):
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.name = name
        self.page_rows = page_rows
        self._database = database or Database.from_session(spark)
        size_options = {"batchsize": str(batch_rows), "fetchsize": str(page_rows)}
        self._options = {**self._database.properties, **size_options}

    @property
    def exists(self) -> bool:
        """Whether the table exists. A failure to connect raises instead of returning False."""
        with self._connection() as connection:
            try:
                connection.createStatement().execute(f"SELECT * FROM {self.name}_about")
            except Py4JJavaError:
                return False
        return True

    @property
    def kind(self) -> str:
        return self._read(f"{self.name}_about").first().fingerprint_kind

    @property
    def chunk_size(self) -> int:
        return self._read(f"{self.name}_about").first().chunk_size

    def create_empty(
        self, schema: StructType, chunk_size: int = KEYS_PER_BLOCK
    ) -> None:
        """Drop and recreate the table, recording the schema's fingerprint kind."""
        one_row = self.spark.range(1, numPartitions=1)
        nulls = (
            lit(None).cast(schema[name].dataType).alias(name) for name in _COLUMNS[1:]
        )
        self._write(
            one_row.toDF("db_index").select("*", *nulls).limit(0),
            self.name,
            "overwrite",
        )
        self._execute(f'ALTER TABLE {self.name} ADD PRIMARY KEY ("db_index")')
        metadata = one_row.select(
            lit(get_fingerprint_kind(schema)), lit(chunk_size).cast("bigint")
        )
        self._write(
            metadata.toDF("fingerprint_kind", "chunk_size"),
            f"{self.name}_about",
            "overwrite",
        )

    def recreate(self, compounds: DataFrame) -> None:
        """Overwrite the table with the given compounds and verify the row count."""
        self.create_empty(compounds.schema)
        self.append(compounds)
        expected, actual = compounds.count(), self.count()
        if actual != expected:
            raise RuntimeError(
                f"{self.name} holds {actual} rows, but the source has {expected}"
            )

    def append(self, compounds: DataFrame) -> None:
        """Insert in batches, one sorted key range per connection, for efficient B-tree inserts."""
        require_same_kind(table=self.kind, rows=get_fingerprint_kind(compounds.schema))
        n_connections = min(task_count(compounds), MAX_CONNECTIONS)
        partitioned = compounds.select(*_COLUMNS).repartitionByRange(
            n_connections, "db_index"
        )
        self._write(partitioned.sortWithinPartitions("db_index"), self.name, "append")

    def store_rejects(self, rejects: DataFrame) -> DataFrame:
        self._write(
            rejects.coalesce(MAX_CONNECTIONS), f"{self.name}_rejected", "overwrite"
        )
        return self._read(f"{self.name}_rejected")

    def count(self) -> int:
        return self._read(f'(SELECT COUNT(*) AS "n" FROM {self.name}) totals').first().n

    def read(self, after_key: int | None = None) -> DataFrame:
        """Read all rows, or only those with a key above ``after_key``, one page at a time."""
        where_clause = "" if after_key is None else f' WHERE "db_index" > {after_key}'
        subquery = f"(SELECT * FROM {self.name}{where_clause}) compounds"
        return with_fingerprint_kind(
            self._read(subquery, self._key_ranges(subquery)), self.kind
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up rows by primary key for the given ``db_index`` values.

        Small key sets use IN clauses. Larger ones go to a staging table for an in-database join.
        """
        keys = stage(keys.select("db_index").dropna().distinct())
        if keys.n_rows <= MAX_LISTED_KEYS:
            literals = [str(key) for (key,) in sorted(keys.frame.collect())]
            offsets = range(0, len(literals), _KEYS_PER_IN_CLAUSE)
            batches = (
                ", ".join(literals[i : i + _KEYS_PER_IN_CLAUSE]) for i in offsets
            )
            matches = self._read(
                self.name, [f'"db_index" IN ({batch})' for batch in batches] or ["1=0"]
            )
            return with_fingerprint_kind(
                materialize(matches.coalesce(MAX_CONNECTIONS)), self.kind
            )

        staging = f"{self.name}_keys_{uuid.uuid4().hex[:8]}"
        self._write(keys.frame.coalesce(MAX_CONNECTIONS), staging, "error")
        try:
            self._execute(
                f'CREATE INDEX {staging.split(".")[-1]}_ix ON {staging} ("db_index")'
            )
            join_sql = f'{self.name} c JOIN {staging} k ON c."db_index" = k."db_index"'
            matches = self._read(
                f"(SELECT c.* FROM {join_sql}) hits", self._key_ranges(staging)
            )
            return with_fingerprint_kind(materialize(matches), self.kind)
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _key_ranges(self, table: str) -> list[str] | None:
        """Build predicates that split a table into roughly equal partitions despite key skew."""
        aggregates = (
            'COUNT(*) AS "n", MIN("db_index") AS "low", MAX("db_index") AS "high"'
        )
        n_rows, min_key, max_key = self._read(
            f"(SELECT {aggregates} FROM {table}) totals"
        ).first()
        n_pages = math.ceil(n_rows / self.page_rows)
        n_tasks = max(
            math.ceil(n_pages / PAGES_PER_TASK), min(n_pages, MAX_CONNECTIONS)
        )
        if n_tasks <= 1:
            return None
        partition_args = ("db_index", min_key, max_key, min(n_tasks, MAX_CONNECTIONS))
        keys = self.spark.read.jdbc(
            self._database.url, table, *partition_args, properties=self._options
        )
        fractions = [i / n_tasks for i in range(1, n_tasks)]
        quantiles = keys.agg(
            percentile_approx("db_index", fractions, 100 * n_tasks)
        ).first()[0]
        bounds = pairwise([*sorted({min_key, *quantiles}), max_key + 1])
        return [f'"db_index" BETWEEN {start} AND {stop - 1}' for start, stop in bounds]

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        url = self._database.url
        return self.spark.read.jdbc(
            url, table, predicates=predicates, properties=self._options
        )

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        rows.write.jdbc(self._database.url, table, mode, self._options)

    def _execute(self, statement: str) -> None:
        """Execute DDL that Spark's JDBC writer does not support."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self._database.properties))
        return closing(
            java.sql.DriverManager.getConnection(self._database.url, properties)
        )
