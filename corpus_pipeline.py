"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, mix and pack.

Usage: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`. Pass `--stages FOLDER` to make the run resumable.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from sitecast.llm import stages
from sitecast.session import build_session
from sitecast.sources.paths import SharedPath

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("minhash_near_dedup", stages.drop_near_copies),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training sequence segments."""
    return stages.run_stages(spark, STAGES, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the pieces, as Parquet")
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's result, so that a rerun skips finished ones",
    )
    args = parser.parse_args()
    logging.basicConfig()
    logging.getLogger("sitecast").setLevel(logging.INFO)
    spark = build_session()
    SharedPath(spark, args.output).require_new()
    stages.run_stages(spark, STAGES, args.data_dir, args.stages).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
