"""Pipeline that turns a table of documents into the token files for one training epoch.

Each stage consumes the full output of the previous stage, and all but the last preserve their input columns.
Stage outputs are materialized in the shared folder, so no stage is recomputed when an executor is lost.
"""

from pyspark.sql import DataFrame, SparkSession

from nightloom.folders import new_checkpoint_path, materialize, staging_folder
from nightloom.llm.decontamination import drop_contaminated
from nightloom.llm.mixing import (
    MIXTURE_ORDER,
    mix_sources,
    compute_sampling_rates,
    restore_shuffle_keys,
)
from nightloom.llm.near_copies import drop_near_duplicates
from nightloom.llm.queries import tokenise, toxicity_model
from nightloom.llm.toxicity import drop_toxic
from nightloom.sources.inputs import Inputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per group of near-duplicates. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, Inputs(spark, sf_dir).table("benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Upsampled rows keep their id."""
    return mix_sources(docs, compute_sampling_rates(docs), numbered=False)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files in shuffled order, and return each row's position in those files."""
    return tokenise(spark, restore_shuffle_keys(docs), MIXTURE_ORDER)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the output of the last stage."""
    docs, (*preprocessing_stages, (last_name, last_stage)) = (
        Inputs(spark, sf_dir).table("documents"),
        STAGES,
    )
    with staging_folder(spark, "corpus") as staging_path:
        for name, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{staging_path}/{name}")
        return materialize(
            last_stage(spark, docs, sf_dir), new_checkpoint_path(spark, last_name)
        )
