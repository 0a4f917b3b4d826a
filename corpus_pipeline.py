"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the input directory. All but the last
preserve the input columns. Edge cases are handled as documented by the underlying operator.
To write the shards, run ``spark-submit corpus_pipeline.py INPUT_FOLDER NEW_OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabloom.llm.decontamination import drop_contaminated
from tabloom.llm.jobs import read_documents
from tabloom.llm.mixing import filter_to_mixture
from tabloom.llm.near_duplicates import drop_near_duplicates
from tabloom.llm.quality import fit_quality_model
from tabloom.llm.sharding import pack_into_shards, write_shards
from tabloom.llm.tables import BENCHMARK, LABELS
from tabloom.session import build_session
from tabloom.sources.storage import Location, get_scratch_location


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and empty texts."""
    return fit_quality_model(docs, LABELS.read(spark, sf_dir)).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to their target weights. Null counts as its own source."""
    return filter_to_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names."""
    return pack_into_shards(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared scratch storage."""
    scratch_dir = get_scratch_location(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = (scratch_dir / name).write_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one folder of Parquet files per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    write_shards(run(spark, args.input), Location(spark, args.output))


if __name__ == "__main__":
    main()
