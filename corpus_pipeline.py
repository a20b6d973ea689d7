"""The corpus pipeline: from raw documents to a mix that is ready for training.

Each stage takes all documents that the stage before it kept, written as Parquet
and read again, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.contamination import decontaminate_documents
from sluice.llm.credentials import mask_document_secrets
from sluice.llm.jaccard import keep_one_of_each_class
from sluice.llm.mixing import mix_documents
from sluice.llm.quality import keep_good_documents
from sluice.llm.store import stored

STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark_decontamination", decontaminate_documents),
    ("secrets", mask_document_secrets),
    ("source_mix", mix_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name)
    return documents
