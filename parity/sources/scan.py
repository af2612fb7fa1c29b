"""Read registered source tables: a Parquet lake, or a database over JDBC.

Sources are named ``(connection, schema, table)``.  A ``SourceCatalog`` maps connection
ids to readers.  ``LakeConnection`` reads one Parquet dataset per table; Spark splits
the files into byte ranges read in parallel, prunes columns and pushes filters down.
``JdbcConnection`` reads a database table in parallel parts, all as of one moment if the
database can name one.  Both keep the source's own schema; an empty
table gives zero rows with its columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parity.spec import SourceRef


class SourceUnavailable(LookupError):
    """No reader is registered for the source's connection."""


def quote_identifier(name: str) -> str:
    """Quote a database identifier, doubling embedded double quotes."""
    return '"' + name.replace('"', '""') + '"'


@dataclass
class LakeConnection:
    """Tables stored as Parquet under ``root``, one dataset per table, file names in lower case."""

    root: str

    def path(self, source: SourceRef) -> str:
        return f"{self.root.rstrip('/')}/{source.table.lower()}.parquet"

    def read(self, spark: SparkSession, source: SourceRef, partition_column: str | None = None) -> DataFrame:
        return spark.read.parquet(self.path(source))


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


@dataclass
class JdbcConnection:
    """A database reached over JDBC. ``options`` carry url, driver and credentials.

    Tables are read in ``num_partitions`` parts by one column, the key's first or, without
    one, the first that can divide them: numbers, dates and timestamps by range, text by
    its last character. Every row lies in exactly one part, those without a value too.

    Parts are separate statements. For a table that others write to, ``moment`` is a query
    that names the present moment and ``as_of`` the table as of then; all parts, and the
    search for their borders, then see the same rows. On Oracle: ``SELECT current_scn FROM
    v$database`` and ``{table} AS OF SCN {moment}``.
    """

    options: dict
    num_partitions: int = 8
    fetch_size: int = 100_000
    moment: str | None = None
    as_of: str = "{table}"

    def _reader(self, spark: SparkSession):
        # A fresh reader per request: DataFrameReader options accumulate on the object.
        return spark.read.format("jdbc").options(**self.options).option("fetchsize", str(self.fetch_size))

    def _first(self, spark: SparkSession, query: str):
        return self._reader(spark).option("query", query).load().first()

    def read(self, spark: SparkSession, source: SourceRef, partition_column: str | None = None) -> DataFrame:
        table = f"{quote_identifier(source.schema)}.{quote_identifier(source.table)}"
        if self.moment is not None:
            table = self.as_of.format(table=table, moment=self._first(spark, self.moment)[0])
        whole = self._reader(spark).option("dbtable", table).load()
        if self.num_partitions <= 1:
            return whole
        fields = [f for f in whole.schema.fields if partition_column in (None, f.name)]
        ranged = [f for f in fields if isinstance(f.dataType, (T.NumericType, T.DateType, T.TimestampType))]
        for field in ranged:
            name = quote_identifier(field.name)
            low, high = self._first(spark, f"SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}")
            if low is None or low == high or low != low or high in (float("inf"), float("-inf")):
                continue
            if isinstance(field.dataType, T.NumericType):
                low, high = math.floor(low), math.floor(high) + 1
            return (self._reader(spark).option("dbtable", table).option("partitionColumn", field.name).option("lowerBound", str(low))
                    .option("upperBound", str(high)).option("numPartitions", str(self.num_partitions)).load())
        for field in fields:
            if isinstance(field.dataType, T.StringType):
                parts = self._text_parts(spark, table, quote_identifier(field.name))
                if len(parts) > 1:
                    return self._reader(spark).jdbc(self.options["url"], table, predicates=parts, properties={"fetchsize": str(self.fetch_size)})
        return whole

    def _text_parts(self, spark: SparkSession, table: str, name: str) -> list[str]:
        """Conditions that deal the rows by the last character of a text column; the last one takes all others."""
        last = f"CASE WHEN LENGTH({name}) > 0 THEN CAST(SUBSTR({name}, LENGTH({name}), 1) AS VARCHAR(4)) END"
        counted = self._reader(spark).option("query", f"SELECT ch, COUNT(*) AS n FROM (SELECT {last} AS ch FROM {table}) t GROUP BY ch").load()
        # Databases limit the length of such lists; rarer characters go with the last part.
        found = counted.toDF("ch", "n").where("ch is not null").orderBy("n", ascending=False).limit(900).collect()
        parts: list[tuple[int, list[str]]] = [(0, []) for _ in range(min(self.num_partitions, len(found) + 1))]
        for row in found:
            at = min(range(len(parts)), key=lambda k: parts[k][0])
            parts[at] = (parts[at][0] + int(row["n"]), [*parts[at][1], _text(row["ch"])])
        lists = [", ".join(chars) for _, chars in parts if chars]
        named = ", ".join(lists[:-1])
        return [f"{last} IN ({x})" for x in lists[:-1]] + ([f"({last} IS NULL OR {last} NOT IN ({named}))"] if named else [])


@dataclass
class SourceCatalog:
    """Connection ids mapped to the readers of their tables."""

    connections: dict = field(default_factory=dict)

    def has(self, connection: str) -> bool:
        return connection in self.connections

    def read(self, spark: SparkSession, source: SourceRef, partition_column: str | None = None) -> DataFrame:
        conn = self.connections.get(source.connection)
        if conn is None:
            raise SourceUnavailable(f"no reader for connection {source.connection!r} ({source.qualified})")
        return conn.read(spark, source, partition_column)

