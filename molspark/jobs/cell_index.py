"""Inverted file (IVF) index partitioned by k-means cell. Searches read only the nearest cells."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, desc, explode

from molspark.functions.fingerprints import get_fingerprint_kind, require_same_kind
from molspark.kernels.arrays import smallest_k_indices
from molspark.kernels.bits import BitVectors
from molspark.models.cells import KMeansModel, train_kmeans
from molspark.operators.ordering import require_positive, top_per_group
from molspark.operators.scan import Query, group_row_indices, scan
from molspark.operators.search import (
    DEFAULT_K,
    require_comparable,
    filter_usable_compounds,
    filter_usable_queries,
)
from molspark.runtime import materialize, ensure_parallelism, task_count
from molspark.sources.stored_table import StoredTable

_N_FOLDERS = 32


class CellIndex:
    """Fingerprints partitioned by ``cell``, with the k-means model used to assign new ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = StoredTable(spark, path, ["db_index"], "cell")

    @classmethod
    def build(
        cls,
        compounds_df: DataFrame,
        path: str,
        n_cells: int = 1024,
        tolerance: float = 0.05,
    ) -> CellIndex:
        """Train k-means and save the model and fingerprints. Search needs only a rough fit."""
        index = cls(compounds_df.sparkSession, path)
        model = train_kmeans(compounds_df, n_cells, tolerance)
        index.table.parts_per_folder = -(-n_cells // _N_FOLDERS)
        model_file = f"cells-{index.table.version + 1}.npz"
        model.save(index.spark, f"{path}/{model_file}")
        index.table.replace(
            _partition_by_cell(compounds_df, model), {"model_file": model_file}
        )
        return index

    @property
    def cells(self) -> KMeansModel:
        return KMeansModel.load(
            self.spark, f"{self.table.path}/{self.table.properties['model_file']}"
        )

    def add(self, compounds_df: DataFrame) -> None:
        """Assign new compounds to the existing cells and append them to the index."""
        require_same_kind(
            index=get_fingerprint_kind(self.table.schema),
            compounds=get_fingerprint_kind(compounds_df.schema),
        )
        self.table.append(_partition_by_cell(compounds_df, self.cells))

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_K,
        min_score: float = 0.6,
        n_probes: int = 6,
    ) -> DataFrame:
        """Return each query's top ``k`` hits in its ``n_probes`` nearest cells, with exact scores.

        Recall is high for close analogs and lower for distant ones. If the probed cells contain
        fewer than ``3 * k`` compounds, the next nearest cells are probed too.
        """
        require_positive(k=k, n_probes=n_probes)
        require_comparable(self.table.read(), queries)
        nearest_cells = self.cells.nearest_cells("query_fingerprint", n_probes, 3 * k)
        probes = ("query_id", "query_fingerprint", explode(nearest_cells).alias("cell"))
        probes = materialize(filter_usable_queries(queries).select(*probes))
        probed_cells = probes.agg(collect_set("cell")).first()[0]

        def find_top_k_per_cell(batch: pa.RecordBatch, probe_batch: list[Query]):
            queries_by_cell = defaultdict(list)
            for probe in probe_batch:
                queries_by_cell[probe["cell"]].append(probe)
            for cell_rows in map(batch.take, group_row_indices(batch["cell"])):
                keys = cell_rows["db_index"].to_numpy()
                vectors = BitVectors(cell_rows["fingerprints"])
                for query in queries_by_cell[cell_rows["cell"][0].as_py()]:
                    row_indices, scores = vectors.at_least(
                        query["query_fingerprint"], min_score
                    )
                    if len(row_indices):
                        top_k = smallest_k_indices(-scores, keys[row_indices], k)
                        yield {
                            "db_index": keys[row_indices[top_k]],
                            "score": scores[top_k],
                            **query,
                        }

        schema = "query_id bigint, db_index bigint, score double"
        hits_df = scan(
            self.table.read(parts=probed_cells), probes, find_top_k_per_cell, schema
        )
        return top_per_group(hits_df, ["query_id"], [desc("score"), "db_index"], k)


def _partition_by_cell(compounds_df: DataFrame, model: KMeansModel) -> DataFrame:
    """Range-partition by cell and key to keep each cell in few files and split skewed cells."""
    vectors_df = ensure_parallelism(
        filter_usable_compounds(compounds_df).select("db_index", "fingerprints")
    )
    assigned_df = materialize(vectors_df.withColumn("cell", model.cell("fingerprints")))
    return assigned_df.repartitionByRange(task_count(assigned_df), "cell", "db_index")
