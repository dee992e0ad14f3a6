"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input directory
containing the labels and benchmark tables. The four filter stages return the retained documents
with all their columns. Every stage handles null values, duplicate rows, extra columns and empty
input.

``run`` returns the packing layout. ``build_corpus_tables``, which also backs this file's CLI,
writes the sequences themselves and is resumable::

    spark-submit corpus_pipeline.py hdfs:///corpus hdfs:///builds/first
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cyclespark.jobs.runs import Run
from cyclespark.llm import decontamination, minhash, packing, quality, toxicity
from cyclespark.llm.queries import packing_layout, read_table
from cyclespark.session import build_session
from cyclespark.sources.folders import materialize_steps, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by the co-trained quality classifier.

    Null and blank texts are dropped. Distinct texts are classified independently, even if their
    ids are equal or null.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity probability below 0.5. Null text is scored as an empty string."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster with five-word shingle similarity of at least 80%.

    Texts without words are not treated as near-duplicates and are kept. Identical rows are
    deduplicated to one.
    """
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Texts without words are kept. Distinct texts are checked independently, even if their ids are
    equal or null.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text becomes a single EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    Each intermediate result is deleted once the next is complete, so at most two exist at a time.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    *_, layout = materialize_steps(read_table(spark, sf_dir, "documents"), steps)
    return layout


def build_corpus_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, int]:
    """Write each filter's output and the token ``sequences`` as tables under ``output_dir``.

    Returns the row counts of ``documents`` and of each output table. Tables are written atomically
    and existing ones are not recomputed. An interrupted build therefore resumes when given the
    same directory, and new input requires a new directory.
    """
    build_run = Run(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage in [*STAGES[:-1], ("sequences", _build_sequences)]:
        with scratch_scope():
            docs = build_run.keep(name, partial(stage, spark, docs, data_dir))
        row_counts[name] = docs.count()
    return row_counts


def _build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.assemble_sequences(
        packing.pack_pieces(packing.tokenize_pieces(docs))
    )


def main() -> None:
    """Start or resume a build from the command line and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Filter documents and pack them into sequences."
    )
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder, or that of a build to resume")
    args = parser.parse_args()
    for name, row_count in build_corpus_tables(
        build_session(), args.data, args.output
    ).items():
        print(f"{name:<16}{row_count:>16,}")


if __name__ == "__main__":
    main()
