"""Default parameters of the jobs, read from the run metadata.

Each default is a small scalar taken from a metadata table (one row), never a
fixed id: the first model of the skin dataset is the one holding the smallest
run id, and so on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIN_DATASET = "Dataset801_Skin"
REGION_DATASET = "Dataset802_SkinRegions"


@dataclass(frozen=True)
class Model:
    trainer: str
    plans: str
    configuration: str
    dataset: str = SKIN_DATASET

    @property
    def name(self) -> str:
        return f"{self.trainer}__{self.plans}__{self.configuration}"

    @property
    def directory(self) -> str:
        return f"results/{self.dataset}/{self.name}"


def first_model(model_runs: DataFrame, dataset: str = SKIN_DATASET, with_probabilities: bool = False) -> Model:
    """The model (trainer, plans, configuration) holding the smallest run id."""
    runs = model_runs.where(F.col("dataset") == dataset)
    if with_probabilities:
        runs = runs.where(F.col("save_probabilities"))
    row = runs.orderBy("run_id").select("trainer", "plans", "configuration").first()
    if row is None:
        raise ValueError(f"no runs of {dataset}")
    return Model(row["trainer"], row["plans"], row["configuration"], dataset)


def first_run(model_runs: DataFrame, dataset: str = SKIN_DATASET, with_probabilities: bool = False) -> int:
    """Smallest run id of a dataset (optionally among runs that saved probabilities)."""
    runs = model_runs.where(F.col("dataset") == dataset)
    if with_probabilities:
        runs = runs.where(F.col("save_probabilities"))
    row = runs.agg(F.min("run_id").alias("r")).first()
    if row is None or row["r"] is None:
        raise ValueError(f"no runs of {dataset}")
    return int(row["r"])


def probability_runs(model_runs: DataFrame, dataset: str = SKIN_DATASET, limit: int = 10_000) -> list[int]:
    """Run ids of a dataset that saved probabilities (bounded run metadata)."""
    rows = (model_runs.where((F.col("dataset") == dataset) & F.col("save_probabilities"))
            .select("run_id").orderBy("run_id").limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError("too many runs for one ensemble")
    return [int(r["run_id"]) for r in rows]
