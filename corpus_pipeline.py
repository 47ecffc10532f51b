"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the previous stage's output. All but the last preserve the schema of the documents table, including
extra columns of any name, and empty input yields empty output. Texts are evaluated in full, without truncation. Null
text is treated as empty, null ids sort last, and a null source is treated as a separate source.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.llm.decontamination import drop_contaminated
from hearthroll.llm.frames import distilled
from hearthroll.llm.mixing import mix_sources, plan_mix
from hearthroll.llm.queries import (
    BENCHMARK_WINDOW,
    MIX_PARAMS,
    MIN_REPEAT_BYTES,
    SIMHASH_PARAMS,
    TOXICITY_THRESHOLD,
    read_table,
    train_toxicity_model,
)
from hearthroll.llm.simhash import drop_near_duplicates
from hearthroll.llm.spans import to_cleaned_documents
from hearthroll.llm.suffix_dedup import remove_repeated_bytes
from hearthroll.llm.toxicity import drop_toxic
from hearthroll.scale.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties arbitrarily.

    Exact duplicates share a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty.

    Rows with equal or null ids are not deduplicated against each other. Texts that were already null or empty are kept.
    """
    return to_cleaned_documents(remove_repeated_bytes(docs, MIN_REPEAT_BYTES))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, including all their duplicates. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy_no`` numbers the copies of a document.

    Duplicate rows get the same number of copies. A source without words contributes no rows.
    """
    return mix_sources(docs, plan_mix(docs, **MIX_PARAMS))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the tables in ``sf_dir``."""
    return _through_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@distilled
def _through_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing intermediate results as Parquet in the shared checkpoint directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)
