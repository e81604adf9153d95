"""From raw documents to training sequences: filter, de-duplicate, redact, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves the document columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from slotbook.llm import jaccard, mixing, secret_scan, toxicity
from slotbook.llm.queries import SOURCE_WEIGHTS, pack_words, read_table, training_labels
from slotbook.scratch import materialize, tidy_scratch
from slotbook.session import session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, training_labels(spark, sf_dir)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each group.

    Texts without words are treated as duplicates of each other.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, and null texts stay null."""
    return _refresh_char_count(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the target source weights.

    Repeated documents keep their id. Texts without words are dropped.
    """
    return _refresh_char_count(
        mixing.plan_mix(docs, mixing.repeating_weights(*SOURCE_WEIGHTS)).apply(docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into token sequences. Null text becomes one end token."""
    return pack_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from ``documents`` in ``sf_dir``. Empty input returns no rows.

    Each stage reads its input from Parquet in the shared directory to avoid recomputation.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    with tidy_scratch(spark):
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
