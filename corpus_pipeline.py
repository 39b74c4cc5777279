"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and tokenize.

Each stage consumes the output of the previous one. All but the last preserve the schema of the
documents table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from assaygrid.llm.corpus import read_corpus, resolve_tokenizer_path
from assaygrid.llm.mixing import mix_documents
from assaygrid.llm.pieces import SentencePieceModel, encode_documents
from assaygrid.llm.queries import SENTENCEPIECE_MODEL_FILE
from assaygrid.llm.repetition import drop_repetitive
from assaygrid.llm.secret_scan import redact_secrets
from assaygrid.llm.text_dedup import drop_similar_texts
from assaygrid.session import build_session
from assaygrid.workspace import ParquetStagingTable


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and empty ones."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, and one row per duplicate ID."""
    return drop_similar_texts(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials, leaving widely copied examples. No rows are dropped."""
    return redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, excluding rows with no words or no ID."""
    return mix_documents(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row with SentencePiece. Null or empty text yields only the EOS ID."""
    return encode_documents(
        docs,
        SentencePieceModel(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, staging intermediate results as Parquet."""
    docs = read_corpus(spark, sf_dir)
    staging = ParquetStagingTable()
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = staging.pass_on(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
