"""The search index: a signature table partitioned by shard, plus its build settings."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from molspark.functions.fingerprints import (
    FINGERPRINT_BITS,
    get_fingerprint_kind,
    require_same_kind,
)
from molspark.functions.keys import KEYS_PER_BLOCK, ColumnOrName
from molspark.functions.signatures import SIGNATURE_BITS, SIGNATURE_SEED, signature
from molspark.sources.stored_table import Properties, StoredTable


@dataclass(frozen=True)
class IndexSettings:
    seed: int = SIGNATURE_SEED
    fingerprint_bits: int = FINGERPRINT_BITS
    signature_bits: int = SIGNATURE_BITS
    shard_size: int = KEYS_PER_BLOCK

    def signature(self, fingerprint: ColumnOrName) -> Column:
        return signature(
            fingerprint, self.seed, self.fingerprint_bits, self.signature_bits
        )


class SignatureIndex:
    """An index directory containing the ``signatures`` and ``damaged`` tables.

    The settings and the last indexed key are committed atomically with the signatures, so the
    high-water mark always matches the stored rows. A shard is a range of ``shard_size`` keys or,
    once the index is *packed*, of that many signatures.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: IndexSettings | None = None
    ):
        """Open an index and validate its seed and bit widths against ``settings``, if given."""
        self.table = StoredTable(spark, f"{path}/signatures", ["db_index"], "shard")
        self.damage_report = StoredTable(spark, f"{path}/damaged", ["db_index"])
        self.settings = settings or IndexSettings()
        if self.table.exists:
            self.settings = IndexSettings(**self.table.properties["settings"])
            if (
                settings
                and replace(settings, shard_size=self.settings.shard_size)
                != self.settings
            ):
                raise ValueError(
                    f"the index at {path} has {self.settings}, not {settings}"
                )

    @property
    def last_key(self) -> int | None:
        """The high-water mark: the largest indexed key, or None if the index is empty."""
        return self.table.properties.get("last_key")

    @property
    def is_packed(self) -> bool:
        return self.table.properties.get("packed", False)

    @property
    def kind(self) -> str:
        """The fingerprint kind used to compute the signatures."""
        return get_fingerprint_kind(self.table.schema, "signature")

    def signatures(self, shard: int | None = None) -> DataFrame:
        """Read ``db_index``, ``shard`` and ``signature`` for one shard, or all by default."""
        return self.table.read(parts=None if shard is None else [shard])

    def create_empty(self, schema: StructType, settings: IndexSettings) -> None:
        self.table.truncate(schema, {"settings": asdict(settings)})
        self.settings = settings
        if self.damage_report.exists:
            self.damage_report.truncate(self.damage_report.schema)

    def append(self, entries: DataFrame, extra_properties: Properties = None) -> None:
        self.table.append(entries, self._description(extra_properties))

    def replace_packed(
        self, entries: DataFrame, extra_properties: Properties = None
    ) -> None:
        """Overwrite the index with packed entries. Searches read the old version until commit."""
        properties = (
            self.table.properties
            | self._description(extra_properties)
            | {"packed": True}
        )
        self.table.replace(entries, properties)

    def require_kind(self, **kinds: str) -> None:
        require_same_kind(
            **kinds, **({"index": self.kind} if self.table.exists else {})
        )

    def _description(self, extra_properties: Properties) -> dict:
        last_key = greatest(F.max("db_index"), lit(self.last_key).cast("bigint"))
        return {
            **(extra_properties or {}),
            "settings": asdict(self.settings),
            "last_key": last_key,
        }
