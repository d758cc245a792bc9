"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before has kept, and the data folder. Its
result is written as Parquet and read again, so a lost executor costs no more than a part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldobs.llm.decontamination import drop_contaminated
from fieldobs.llm.linededup import clean_lines
from fieldobs.llm.neardup import keep_one_of_each
from fieldobs.llm.packing import pack_documents
from fieldobs.llm.tokenizing import tokenizer_path
from fieldobs.llm.toxicity import drop_toxic
from fieldobs.session import new_output_path
from fieldobs.sources.tables import read_table


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", clean_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
