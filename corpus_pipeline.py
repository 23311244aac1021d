"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the document schema, including extra columns, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeband.llm import mixing, near_duplicates, packing, pii, tokenizing
from homeband.llm.quality_rules import QualityRules
from homeband.llm.queries import SEQUENCE_TOKENIZER, SOURCE_WEIGHTS
from homeband.llm.tables import load, tokenizer_path
from homeband.llm.text_statistics import text_statistics
from homeband.session import build_session, releasing_scratch, staged
from homeband.sources.outputs import replacing


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality rules, calibrating the forest's threshold on the ``labels`` table.

    Null, empty and short texts are dropped. Texts are evaluated without truncation, and duplicate rows get the same
    result. Nulls in other columns are ignored.
    """
    stats_df = staged(text_statistics(docs.select("doc_id", "text")).drop("text"))
    return QualityRules.fit(stats_df, load(spark, sf_dir, "labels")).survivors(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles.

    The row with the smallest id is kept (nulls last), and identical rows are deduplicated. Texts without words never
    match another text.
    """
    return near_duplicates.find_duplicates(docs).survivors(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for every row, including duplicates. Null texts stay null."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match cyclic source weights of 1, 2, 3, preserving the word count.

    The null source is ordered last, texts without words are dropped, and duplicate rows are sampled equally often.
    """
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, their checksum and its slot in a sequence of up to 2,048 tokens.

    Every copy of a document is packed, regardless of id. A null or empty text yields only the separator token, and only
    texts longer than a sequence are split. ``packing.assemble_sequences`` combines the chunks into training rows.
    """
    chunks_df = tokenizing.tokenize_and_chunk(docs, tokenizer_path(SEQUENCE_TOKENIZER))
    return packing.pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mix_sources", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialized to shared storage. A stage's scratch tables are deleted when it finishes, and the
    intermediate results are deleted after the last stage.
    """
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with releasing_scratch(spark) as persist_result:
        for _, stage in cleaning_stages:
            with releasing_scratch(spark) as persist_stage_output:
                docs = persist_stage_output(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on an input directory and write the packed ``sequences`` table."""
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True)
    args, spark = parser.parse_args(), build_session()
    with releasing_scratch(spark), replacing(spark, args.output) as output:
        output.write("sequences", packing.assemble_sequences(run(spark, args.tables)))


if __name__ == "__main__":
    main()
