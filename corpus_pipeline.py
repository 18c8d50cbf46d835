"""From raw documents to token ids: filter, remove copies, mix sources, encode.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is
written and read again before the next stage. All but the last return the
columns of the documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import exact_copies, mixing, near_copies, pieces, quality
from parcelflow.llm.jobs import tokenizer_file
from parcelflow.session import fresh_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    rows = docs.select("text", F.struct("*").alias("document"))
    return quality.ledger(rows).where(quality.kept()).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of similar ones; documents without doc_id stay."""
    groups = near_copies.near_copies(spark, docs)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in the order of the block permutations."""
    rows = docs.select("doc_id", "source", mixing.text_tokens().alias("tokens"), F.struct("*").alias("document"))
    mixed = mixing.mix_sources(rows, tokens=F.col("tokens"))
    return mixed.orderBy("pass_no", "block_rank", "doc_id").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids, a digest of the decoded text, and the row's place in the files of the mixture.

    Tasks read files in any order. Sorted by shard, split and place, the rows follow
    the mixture again. The shard is null for documents that come from no written files.
    """
    place = [F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("int").alias("shard"),
             F.expr("input_file_block_start()").alias("split"), F.monotonically_increasing_id().alias("place")]
    rows = docs.select(F.struct("doc_id", *place).alias("doc_id"), "text")  # the encoder hands on any id
    encoded = pieces.encode_documents(rows, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id.doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"),
                          "doc_id.shard", "doc_id.split", "doc_id.place")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
