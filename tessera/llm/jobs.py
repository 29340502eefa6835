"""The text operators applied to the tables of a data folder, one function each.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as Parquet. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import centroids, decontaminate, exact, idfiles, language, lm, packing, personal, simhash, tokens, toxicity
from tessera.llm.text import remainder, text_of, tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOXICITY_FOLDS = 5
SCORE_FOLDS, SCORE_HELD_OUT = 7, 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 4,096 tokens."""
    return tokens.count_tokens(table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, with letter statistics learned from the documents."""
    model = language.fit_letters(table(spark, data_dir, "documents"))
    return language.identify(table(spark, data_dir, "pages"), model)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal.personal_data(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from learning."""
    docs, held_out = table(spark, data_dir, "documents"), remainder("doc_id", TOXICITY_FOLDS) == 0
    model = toxicity.fit(docs, table(spark, data_dir, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(text_of()).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model that learns from six sevenths of them."""
    docs = table(spark, data_dir, "documents")
    return lm.score(docs, remainder("doc_id", SCORE_FOLDS) == SCORE_HELD_OUT)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and the one that stays of each group."""
    return exact.exact_duplicates(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to compressed files in the order of the keys, and their digests as read back."""
    index = idfiles.write_ids(table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return idfiles.read_ids(index).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, with how tight each is."""
    return centroids.cluster(table(spark, data_dir, "embeddings")).described()
