"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2, size

from cartlake.llm import (
    likelihood,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    site_templates,
    url_filter,
)
from cartlake.llm.frames import stage, utf8_bytes
from cartlake.llm.tokens import resolve_vocabulary_path
from cartlake.operators.tables import union_by_name
from cartlake.sources.files import FileSystemClient

MAX_REPARTITION_FILE_BYTES = 2**30
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_REPEAT_BYTES = 200
SUBWORD_VOCABULARY_FILE = "piece_bpe_32k.model"
FOLDS, HELD_OUT_FOLD = 7, 2
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
NUM_TOPICS = 8
SAMPLE_FRACTION = 0.6
MIXTURE_TARGETS = {
    "source": mixing.TemperatureSampling(0.5),
    "lang": mixing.TemperatureSampling(0.7),
    "topic": mixing.TemperatureSampling(0.7),
}
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning a single small file to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        FileSystemClient(spark).size(path) > MAX_REPARTITION_FILE_BYTES
        or len(df.inputFiles()) > 1
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per chunk with a token ID checksum."""
    chunks = packing.pack(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TOKENIZER_FILE),
        end_id=EOS_TOKEN_ID,
        sequence_length=SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = ("sequence_id", "offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate component of each document."""
    docs = read_table(spark, data_dir, "documents")
    components = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings and return removal statistics for each document."""
    deduplicated = repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    n_bytes = length(utf8_bytes("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def subword_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a subword model trained on all but one held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = likelihood.fit(
        docs.filter(~is_held_out), resolve_vocabulary_path(SUBWORD_VOCABULARY_FILE)
    )
    return likelihood.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of every twentieth, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, NUM_NEIGHBOURS)
    return neighbours.search(
        index,
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources, languages and topics by temperature sampling, with one row per document."""
    docs = mixing.with_tokens_and_topic(
        read_table(spark, data_dir, "documents"), NUM_TOPICS
    )
    return mixing.sample_mixture(
        stage(docs.select("doc_id", *MIXTURE_TARGETS, "n_tokens")),
        MIXTURE_TARGETS,
        SAMPLE_FRACTION,
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and rule failures for each document and apply the standard policy."""
    ledger = quality.build_ledger(read_table(spark, data_dir, "documents"))
    evaluated = quality.apply_policy(ledger).withColumn(
        "base_failed", quality.BASIC_POLICY.rejects()
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failures", "policy_version"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy and rule, the documents that fail it and those that would pass without it.

    The texts are scanned once to build the ledger, regardless of the number of policies.
    """
    ledger = quality.build_ledger(read_table(spark, data_dir, "documents"))
    return union_by_name(
        quality.compute_rule_ablations(ledger, policy).select(
            lit(policy.version).alias("policy_version"), "*"
        )
        for policy in (
            quality.BASIC_POLICY,
            quality.STANDARD_POLICY,
            quality.STRICT_POLICY,
        )
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to shards with balanced row counts, stratified by source."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8_bytes("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        "source",
    )
    return sharding.assign_shards(doc_metadata, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page."""
    texts = site_templates.extract_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page. URLs that match no rule are allowed."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(urls, URL_RULES).drop("url")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
