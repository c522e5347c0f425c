"""Model registry, stored as a directory with one table of versions and one of their trees."""

import dataclasses
from collections import defaultdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from riskloom.errors import ModelError
from riskloom.models.ensemble import Model, Node
from riskloom.sources.files import Location
from riskloom.sources.tables import read_output, create_local_df, table_path

TABLE_SCHEMAS = {
    "model_registry": {
        "model_version": "bigint",
        "registered_at": "timestamp",
        "base_margin": "double",
        "feature_cols": "array<string>",
        "type_mapping": "array<struct<code: string, idx: int>>",
    },
    "model_trees": {
        "tree_id": "bigint",
        "model_version": "bigint",
        "tree_no": "bigint",
        "nodes": "array<struct<feature_idx: int, threshold: double,"
        " left_node: int, right_node: int, leaf_value: double>>",
    },
}

# Models are collected to the driver, so limit the total number of trees loaded.
MAX_TREES = 50_000


class ModelRegistry:
    """Versioned model store. The latest version is the champion, the previous one the challenger."""

    def __init__(self, spark: SparkSession, registry_dir: str):
        self.spark = spark
        self.folder = registry_dir

    def latest(self) -> Model:
        return self.newest(1)[0]

    def newest(self, limit: int | None = None) -> list[Model]:
        """Load the latest ``limit`` models (all by default), in descending version order."""
        versions_df = self._read("model_registry").orderBy(desc("model_version"))
        entries = versions_df.limit(limit or MAX_TREES + 1).collect()
        if not entries:
            raise ModelError(f"no model is registered in {self.folder}")
        trees_df = self._read("model_trees").filter(
            f"model_version >= {entries[-1].model_version}"
        )
        records = trees_df.limit(MAX_TREES + 1).toArrow().sort_by("tree_no").to_pylist()
        if len(records) > MAX_TREES:
            raise ModelError(f"the models asked for have more than {MAX_TREES} trees")
        trees_by_version = defaultdict(list)
        for record in records:
            trees_by_version[record["model_version"]].append(
                [Node(**node) for node in record["nodes"]]
            )
        return [
            Model(
                version=entry.model_version,
                base_margin=entry.base_margin,
                feature_cols=tuple(entry.feature_cols),
                type_mapping={item.code: item.idx for item in entry.type_mapping},
                trees=trees_by_version[entry.model_version],
            )
            for entry in entries
        ]

    def register(self, model: Model, at_least: int = 1) -> Model:
        """Register the model as the next version and return a copy with that version number.

        The registry entry is written last, so a partially registered model is never loaded. Its
        version number is not reused once its trees have been written.
        """
        max_version = 0
        if self._location("model_trees").exists():
            max_version = (
                self._read("model_trees").agg(F.max("model_version")).first()[0] or 0
            )
        version = max(max_version + 1, at_least)
        tree_records = [
            {
                "tree_id": version * MAX_TREES + tree_no,
                "model_version": version,
                "tree_no": tree_no,
                "nodes": [node._asdict() for node in tree],
            }
            for tree_no, tree in enumerate(model.trees, start=1)
        ]
        entry = {
            "model_version": version,
            "registered_at": datetime.now(UTC),
            "base_margin": model.base_margin,
            "feature_cols": list(model.feature_cols),
            "type_mapping": list(model.type_mapping.items()),
        }
        self._append("model_trees", tree_records)
        self._append("model_registry", [entry])
        return dataclasses.replace(model, version=version)

    def _location(self, table: str) -> Location:
        return Location(self.spark, table_path(self.folder, table))

    def _read(self, table: str) -> DataFrame:
        location = self._location(table)
        if not location.exists():
            raise ModelError(f"no model is registered in {self.folder}")
        return read_output(self.spark, str(location), TABLE_SCHEMAS[table])

    def _append(self, table: str, records: list[dict]) -> None:
        df = create_local_df(self.spark, records, TABLE_SCHEMAS[table])
        df.coalesce(1).write.mode("append").parquet(str(self._location(table)))


def load_latest_model(spark: SparkSession, registry_dir: str) -> Model:
    """Load the latest (champion) model from the registry in ``registry_dir``."""
    return ModelRegistry(spark, registry_dir).latest()
