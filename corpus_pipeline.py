"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Intermediate results are written to the cluster's shared storage, so losing an executor recomputes
at most part of one stage. When run as a script, it can also resume after an application failure.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cartlake.llm import mixing, packing, quality, repeats, simhash
from cartlake.llm import queries as production
from cartlake.llm.frames import fingerprint_files, stage, materialize_once
from cartlake.llm.tokens import resolve_vocabulary_path
from cartlake.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty ones."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id per group."""
    return simhash.drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_HAMMING_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages at character boundaries and update ``n_chars`` for modified rows.

    Documents left with only whitespace are dropped. Documents without repeated passages pass
    through unchanged, even if their text is null or empty.
    """
    deduped_df = repeats.remove_duplicate_substrings(
        _pack_row_struct(docs, "doc_id", "text"),
        production.MIN_REPEAT_BYTES,
        whole_characters=True,
    )
    is_unchanged = size("removed_spans") == 0
    text = col("kept_bytes").cast("string")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length(text).cast("long"))
    retained_df = deduped_df.filter(is_unchanged | text.rlike(r"\S"))
    return retained_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic shares, treating null as its own category."""
    wrapped_df = _pack_row_struct(docs, "doc_id", "text", "source", "lang")
    enriched_df = mixing.with_tokens_and_topic(wrapped_df, production.NUM_TOPICS)
    mixture_df = mixing.sample_mixture(
        enriched_df, production.MIXTURE_TARGETS, production.SAMPLE_FRACTION
    )
    return mixture_df.filter("selected").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows (null text as empty), returning a row of token ids per piece."""
    return packing.pack(
        docs,
        resolve_vocabulary_path(production.TOKENIZER_FILE),
        end_id=production.EOS_TOKEN_ID,
        sequence_length=production.SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = production.read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, target: str) -> dict[str, str]:
    """Run the stages with no completed output under ``target`` and return every stage's path.

    Outputs are keyed by a fingerprint of the input files, so changed input reruns the pipeline
    from the first stage. Configuration changes are not detected and require a new ``target``.
    """
    output_dir = f"{target}/{fingerprint_files(spark, f'{sf_dir}/documents.parquet')}"
    docs = production.read_table(spark, sf_dir, "documents")
    paths = {}
    for name, apply_stage in STAGES:
        compute = partial(apply_stage, spark, docs, sf_dir)
        paths[name] = materialize_once(spark, f"{output_dir}/{name}", compute)
        docs = spark.read.parquet(paths[name])
    return paths


def main() -> None:
    """Run or resume the pipeline, and print each stage's number of rows and path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--inputs", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--target", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args()
    spark = build_session()
    for name, path in run_resumably(spark, args.inputs, args.target).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _pack_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that keeps the originals from being overwritten."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    main()
