"""The operators applied to the tables of an input folder.

Every function takes the session and the folder, reads whole tables and whole
texts, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exact_duplicates as exact
from marketlens.llm import clusters, decontamination, divergence, language, mixing, near_duplicates, quality, repeated_passages, subwords, toxicity, url_filter, warc
from marketlens.llm.tables import read
from marketlens.session import new_path


def _fold(folds: int) -> Column:
    """The part of the documents that a row belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named after its least id."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    labelled = read(spark, folder, "labels").where(_fold(3) != 1).selectExpr("doc_id as id", "quality as label")
    weights = quality.learn(labelled, docs.selectExpr("doc_id as id", "text"))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays, and a digest of its text."""
    docs = read(spark, folder, "documents")
    return exact.exact_duplicates(docs, also={"text_sha256": F.sha2(exact.normalised(F.col("text")), 256)})


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    model = language.learn(docs.where(_fold(4) != 2).selectExpr("doc_id as id", "lang as label"), docs.selectExpr("doc_id as id", "text"))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    labelled = read(spark, folder, "labels").where(_fold(5) != 0).selectExpr("doc_id as id", "toxic as label")
    lexicon = toxicity.learn(labelled, docs.selectExpr("doc_id as id", "text"))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


#: Shares of the training mix; sources of one language weigh the same.
MIX = {"domain": {"long": 0.7, "short": 0.3}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def mixed(docs: DataFrame) -> DataFrame:
    """As many tokens as ``docs`` has, in the shares of MIX.

    Long reads (2,000 characters or more) and short texts are the domains.
    """
    domain = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIX)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training run, with the epoch that each is read in."""
    found = mixed(read(spark, folder, "documents"))
    epoch = F.col(found.columns[-1]).alias("epoch")  # documents may have a column of that name
    return found.select("doc_id", "lang", "source", epoch, mixing.token_count(F.col("text")).alias("tokens"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds an item of the benchmark."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
#: Hosts with one of these words in their name are on the block list.
BLOCKED_WORDS = ["adult", "bets", "casino", "farm", "porn", "spam"]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules and a host block list."""
    pages = read(spark, folder, "pages")
    hosts = pages.select(url_filter.host_of(F.col("url")).alias("key")).distinct()
    listed = hosts.where(F.col("key").rlike(f"(^|[.-])({'|'.join(BLOCKED_WORDS)})([.-]|$)"))
    return url_filter.verdicts(pages, URL_RULES, url_filter.cascade(hosts, listed))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back record by record."""
    path = new_path(spark, "archives")
    warc.write_streams(warc.records(read(spark, folder, "pages")), f"{path}/streams")
    warc.normalise(spark, f"{path}/streams", f"{path}/records")
    found = warc.read_records(spark, f"{path}/records", warc.index(spark, f"{path}/records", f"{path}/index"))
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that a document shares with another one."""
    return repeated_passages.repeated_passages(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """The number of subword ids of every document, and digests of the ids and of what they decode to.

    ``model`` is a SentencePiece model, by its path or by its name in the folder TOKENIZER_DIR.
    """
    vocabulary = subwords.vocabulary(os.path.join(os.environ.get("TOKENIZER_DIR", ""), model))
    return subwords.encode(read(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 finite components, with the spread of its cluster and of all."""
    vectors = clusters.whole_vectors(read(spark, folder, "embeddings"), "embedding", size=64, scale=64)
    found, centroids = clusters.cluster(vectors, "vec_id", "embedding")
    spread = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    rows = [(r.cluster, int(r.inertia), int(sum(x.inertia for x in spread)), clusters.digest(centroids[r.cluster])) for r in spread]
    spread = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(spread), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the words of each source differ from those of the others and of its language."""
    return divergence.divergence(read(spark, folder, "documents"))
